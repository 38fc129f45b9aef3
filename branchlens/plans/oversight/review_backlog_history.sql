-- uses: standing_orders
WITH waits AS (
    SELECT branch_code, order_amount, 1 AS tier, order_entry_date::DATE AS began, tier1_date::DATE AS ended
    FROM standing_orders
    UNION ALL
    SELECT branch_code, order_amount, 2, tier1_date::DATE, tier2_date::DATE
    FROM standing_orders
    WHERE tier2_user_id IS NOT NULL
), days AS (
    SELECT range::DATE AS backlog_day FROM range(DATE '2026-01-01', DATE '2026-10-01', INTERVAL 1 DAY)
)
SELECT
    branch_code, tier, backlog_day, count(*) AS open_orders,
    coalesce(round(sum(order_amount::DECIMAL(28, 6)), 2)::DOUBLE, 0) AS open_amount,
    count(*) FILTER (backlog_day - began > 7) AS over_week, max(backlog_day - began)::INT AS oldest_days
FROM waits
JOIN days ON backlog_day >= began AND backlog_day < coalesce(ended, DATE 'infinity')
WHERE branch_code IS NOT NULL
GROUP BY ALL
