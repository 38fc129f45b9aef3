-- uses: standing_orders
SELECT
    tier1_user_id, date_trunc('month', order_entry_date)::DATE AS entry_month, count(*) AS order_count,
    count(*) FILTER (tier1_action = 'REJECT') AS rejected, count(*) FILTER (waited < 0) AS backdated,
    median(waited) FILTER (waited >= 0) AS median_hours, max(waited) FILTER (waited >= 0) AS max_hours
FROM (SELECT *, (epoch_us(tier1_date) - epoch_us(order_entry_date)) / 3.6e9 AS waited FROM standing_orders)
WHERE order_entry_date >= TIMESTAMP '2026-01-01' AND order_entry_date < TIMESTAMP '2026-10-01'
    AND tier1_user_id IS NOT NULL
GROUP BY ALL
