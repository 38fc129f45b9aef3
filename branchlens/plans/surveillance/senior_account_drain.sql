-- uses: trades_of_year
WITH plan_values AS (
    SELECT client_id, plan_id, max(market_value) AS market_value
    FROM plan_balances
    WHERE balance_date = (SELECT max(balance_date) FROM plan_balances WHERE balance_date < DATE '2026-01-01')
    GROUP BY ALL
), held AS (
    SELECT client_id, round(sum(market_value::DECIMAL(28, 6)), 2)::DOUBLE AS opening_value FROM plan_values GROUP BY ALL
), sold AS (
    SELECT client_id, round(sum(gross_amount::DECIMAL(28, 6)), 2)::DOUBLE AS redeemed, count(*) AS redemptions
    FROM trades_of_year
    WHERE trade_code IN (7111, 7211, 7312, 7313, 7314, 7315) AND gross_amount > 0
    GROUP BY ALL
)
SELECT client_id, rep_id, opening_value, redeemed, redemptions, redeemed / opening_value AS redeemed_share
FROM investors
JOIN held USING (client_id)
JOIN sold USING (client_id)
WHERE year(birth_date) <= 1956 AND birth_date <> TIMESTAMP '1900-01-01'
    AND opening_value > 0 AND opening_value <= 4 * redeemed
