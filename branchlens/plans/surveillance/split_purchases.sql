WITH small AS (
    SELECT client_id, trade_date::DATE AS trade_day, gross_amount
    FROM trades
    WHERE trade_code IN (2111, 2211) AND gross_amount > 0 AND gross_amount < 10000
)
SELECT
    e.client_id, e.trade_day AS end_day, count(*) AS purchase_count,
    round(sum(gross_amount::DECIMAL(28, 6)), 2)::DOUBLE AS gross_total
FROM (SELECT DISTINCT client_id, trade_day FROM small) e
JOIN small s ON s.client_id = e.client_id AND s.trade_day BETWEEN e.trade_day - 6 AND e.trade_day
WHERE e.trade_day >= DATE '2026-01-01' AND e.trade_day < DATE '2026-10-01'
GROUP BY e.client_id, e.trade_day
HAVING gross_total >= 10000
