WITH dated AS (
    SELECT 'trades' AS source_table, trade_date AS moment FROM trades
    UNION ALL
    SELECT 'order_reviews', order_entry_date FROM order_reviews
    UNION ALL
    SELECT 'audit_log', changed_at FROM audit_log
), needed AS (
    FROM dated WHERE moment >= TIMESTAMP '2026-01-01' AND moment < TIMESTAMP '2026-10-01'
    UNION ALL
    SELECT 'plan_balances', balance_date FROM plan_balances QUALIFY balance_date = max(balance_date) OVER ()
)
SELECT source_table, date_trunc('month', moment)::DATE AS month, count(*) AS row_count
FROM needed
GROUP BY ALL
