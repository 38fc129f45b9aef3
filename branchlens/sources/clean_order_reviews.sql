SELECT * REPLACE (
    upper(rtrim(branch_code, ' ')) AS branch_code,
    upper(rtrim(rep_code, ' ')) AS rep_code,
    upper(rtrim(order_type, ' ')) AS order_type,
    upper(rtrim(tier1_action, ' ')) AS tier1_action,
    upper(rtrim(tier2_action, ' ')) AS tier2_action
)
FROM order_reviews
