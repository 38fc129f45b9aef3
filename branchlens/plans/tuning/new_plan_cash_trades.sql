-- uses: trades_of_year, clean_fund_variants
SELECT
    trade_id, plan_id, branch_id, plan_setup, trade_date, trade_code, gross_amount,
    row_number() OVER (PARTITION BY plan_id ORDER BY trade_date, trade_id) = 1 AS opens_plan
FROM trades_of_year
JOIN plans USING (plan_id)
JOIN clean_fund_variants USING (variant_id)
WHERE net_amount IS NOT NULL AND fund_type IS NOT NULL
    AND plan_setup >= TIMESTAMP '2026-01-01' AND plan_setup < TIMESTAMP '2026-10-01'
QUALIFY fund_type = 'CMA'
