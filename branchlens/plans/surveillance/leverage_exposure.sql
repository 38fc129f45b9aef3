-- uses: clean_plans
WITH valued AS (
    SELECT plan_id, balance_date, max(market_value) AS market_value
    FROM plan_balances
    WHERE balance_date = (SELECT max(balance_date) FROM plan_balances)
    GROUP BY ALL
), owing AS (
    SELECT valued.*, [l.loan_amount FOR l IN loans IF l.loan_stop IS NULL OR l.loan_stop::DATE > balance_date] AS owed
    FROM valued
    JOIN clean_plans USING (plan_id)
    WHERE plan_status = 'A' AND plan_code IN ('18', '41')
)
SELECT
    plan_id, balance_date, market_value, coalesce(len(owed), 0)::INT AS open_loans,
    coalesce(round(list_sum(owed), 2), 0) AS loan_total,
    if(market_value > 0, loan_total / market_value, NULL) AS loan_to_value, loan_total > market_value AS under_water
FROM owing
