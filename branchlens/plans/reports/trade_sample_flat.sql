-- uses: review_picks
SELECT
    branch_code, branch_name, branch_status, branch_manager, branch_dealer_code,
    client_id, client_name, plan_id, plan_type, plan_setup, rep_name, trade_id, variant_id, fund_code, fund_name,
    fund_category, risk_code, risk_label, rep_code, trade_watch, channel, trade_date, trade_label, gross_amount,
    net_amount, age, horizon, coalesce(birth_date, TIMESTAMP '1900-01-01') AS birth_date,
    sample_type, rule_id, rule_rank, selection_rule, sample_sequence
FROM review_picks
WHERE run = 'flat'
