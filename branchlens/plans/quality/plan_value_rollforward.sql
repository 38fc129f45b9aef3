WITH pairs AS (
    SELECT
        plan_id, lag(balance_date) OVER timeline AS from_date, balance_date AS to_date,
        lag(max(market_value)) OVER timeline AS opening_value, max(market_value) AS closing_value
    FROM plan_balances
    WHERE market_value IS NOT NULL AND plan_id IS NOT NULL AND balance_date IS NOT NULL
    GROUP BY plan_id, balance_date
    WINDOW timeline AS (PARTITION BY plan_id ORDER BY balance_date)
), flows AS (
    SELECT
        p.*, count(t.plan_id) AS trade_count,
        coalesce(round(sum(amount) FILTER (trade_code IN (2111, 2211, 4711, 4910, 4911)), 2), 0) AS inflow,
        coalesce(round(sum(amount) FILTER (trade_code IN (7111, 7211, 7312, 7313, 7314, 7315)), 2), 0) AS outflow
    FROM pairs p
    LEFT JOIN (SELECT *, gross_amount::DECIMAL(28, 6) AS amount FROM trades) t
        ON t.plan_id = p.plan_id AND t.trade_date::DATE > from_date AND t.trade_date::DATE <= to_date
    WHERE from_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    * REPLACE (inflow::DOUBLE AS inflow, outflow::DOUBLE AS outflow),
    round(closing_value::DECIMAL(28, 6) - opening_value::DECIMAL(28, 6) - inflow + outflow, 2)::DOUBLE AS unexplained
FROM flows
