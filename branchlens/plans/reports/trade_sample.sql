-- uses: review_picks
SELECT
    group_code, group_name, group_status, group_manager, group_dealer_code,
    branch_code, branch_name, branch_status, branch_manager, branch_dealer_code, period_from, period_to,
    client_id, client_name, plan_id, trade_id, coalesce(fund_category, '') AS fund_category, risk_code, rep_code,
    channel, trade_date, gross_amount, age, horizon_code, order_source, order_id, approver_user_id,
    sample_type, rule_id, rule_rank, rule_subrank, selection_rule, sample_sequence
FROM review_picks
WHERE run = 'current'
