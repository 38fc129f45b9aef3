-- uses: trades_of_year
SELECT
    r.trade_id, r.plan_id, r.trade_date, r.gross_amount, r.deferred_charge,
    p.trade_id AS rebuy_trade_id, p.trade_date AS rebuy_date, p.gross_amount AS rebuy_amount
FROM trades_of_year r
JOIN trades p ON p.plan_id = r.plan_id AND p.trade_date BETWEEN r.trade_date AND r.trade_date + INTERVAL 720 HOURS
WHERE r.trade_code IN (7111, 7211, 7312, 7313, 7314, 7315) AND r.deferred_charge > 0 AND p.trade_code IN (2111, 2211)
QUALIFY row_number() OVER (PARTITION BY r.trade_id ORDER BY p.trade_date, p.trade_id) = 1
