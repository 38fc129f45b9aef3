SELECT
    branch_id, trade_date::DATE AS trade_day, count(*) AS trade_count, count(*) - count(wire_number) AS direct_count,
    count(*) FILTER (entry_date::DATE > trade_date::DATE) AS late_count,
    coalesce(round(sum(gross_amount::DECIMAL(28, 6)), 2)::DOUBLE, 0) AS gross_total
FROM trades
WHERE branch_id IS NOT NULL AND trade_date IS NOT NULL
GROUP BY ALL
