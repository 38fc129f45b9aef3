-- uses: standing_orders
SELECT
    branch_code, count(*) AS order_count, count(tier2_user_id) AS escalated, count(*) FILTER (pending) AS undecided,
    count(tier2_user_id) FILTER (tier1_action = 'ACCEPT' AND tier2_action = 'REJECT') AS overturned,
    escalated / order_count AS escalation_rate, min(order_entry_date) FILTER (pending) AS oldest_undecided
FROM (SELECT *, tier2_user_id IS NOT NULL AND nullif(tier2_action, '') IS NULL AS pending FROM standing_orders)
WHERE order_entry_date >= TIMESTAMP '2026-01-01' AND order_entry_date < TIMESTAMP '2026-10-01'
    AND branch_code IS NOT NULL
GROUP BY branch_code
