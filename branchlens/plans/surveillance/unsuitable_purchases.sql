-- uses: trades_of_year, plan_kyc_profile
SELECT
    trade_id, branch_id, client_id, plan_id, variant_id, trade_date, gross_amount, risk_code,
    coalesce(gross_amount >= 2500, FALSE) AS reaches_threshold
FROM trades_of_year
JOIN plan_kyc_profile USING (plan_id)
JOIN fund_variants USING (variant_id)
WHERE trade_code IN (2111, 2211) AND risk_code IN (35, 40, 45, 50, 100)
    AND greatest(risk_low, risk_low_medium, risk_medium) > 0 AND greatest(risk_medium_high, risk_high, 0) = 0
