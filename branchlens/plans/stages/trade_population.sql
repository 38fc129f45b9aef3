-- uses: review_populations
SELECT
    trade_id, group_code, branch_code, order_id, client_id, plan_id, rep_id, rep_code, trade_code, trade_date,
    gross_amount, channel, trade_watch, plan_code, risk_code, age, horizon_code, new_plan
FROM review_populations
WHERE run = 'current'
