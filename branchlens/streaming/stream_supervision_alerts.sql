-- uses: clean_investors, clean_reps, clean_plans
SELECT
    trade_id,
    CASE
        WHEN trade_watch = 1 THEN 101
        WHEN plan_code IN ('18', '41') THEN 102
        WHEN trade_code IN (2111, 2211) AND risk_code IN (35, 40, 45, 50, 100) AND gross_amount >= 2500 THEN 103
        WHEN trade_code IN (2111, 2211) AND risk_code = 30 AND gross_amount >= 5000 THEN 104
        WHEN trade_code IN (2111, 2211) AND gross_amount >= 10000 THEN 105
        WHEN trade_code IN (4611, 4711, 4910, 4911) AND gross_amount >= 10000 THEN 106
        WHEN trade_code IN (7111, 7211, 7312, 7313, 7314, 7315) AND gross_amount >= 10000 THEN 107
    END AS rule_id,
    trades.branch_id, client_id, rep_code, trade_date, gross_amount
FROM trades
LEFT JOIN clean_investors USING (client_id)
LEFT JOIN clean_reps USING (rep_code)
LEFT JOIN clean_plans USING (plan_id)
LEFT JOIN fund_variants USING (variant_id)
WHERE rule_id IS NOT NULL
