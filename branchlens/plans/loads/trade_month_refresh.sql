SELECT
    date_trunc('month', trade_date)::DATE AS trade_month, branch_id, count(*) AS trade_count,
    count(*) FILTER (entry_date >= TIMESTAMP '2026-09-01') AS added_count,
    coalesce(round(sum(gross_amount::DECIMAL(28, 6)), 2)::DOUBLE, 0) AS gross_total
FROM trades
WHERE trade_date IS NOT NULL AND branch_id IS NOT NULL
GROUP BY ALL
