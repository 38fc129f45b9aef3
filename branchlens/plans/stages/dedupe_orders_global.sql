-- uses: standing_orders, branch_scope
SELECT
    group_code, order_id, if(archived, 'ARCHIVE', 'SNAPSHOT') AS order_source, review_id, snapshot_id, branch_code,
    order_entry_date, order_amount, tier1_user_id, tier1_primary
FROM standing_orders
JOIN branch_scope USING (branch_code)
WHERE group_code IS NOT NULL AND order_id IS NOT NULL
    AND order_entry_date >= TIMESTAMP '2026-01-01' AND order_entry_date < TIMESTAMP '2026-10-01'
