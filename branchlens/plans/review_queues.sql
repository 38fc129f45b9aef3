-- uses: review_approvals, review_matches
WITH admitted AS (
    SELECT t.*, a.order_source, a.review_id, a.snapshot_id, a.approver_user_id
    FROM review_populations t
    LEFT JOIN review_approvals a ON a.run = t.run AND a.trade_id = t.trade_id
    WHERE a.trade_id IS NOT NULL OR t.policy = 'flat'
), candidates AS (
    SELECT t.*, m.sample_type, m.rule_id, m.rule_rank, m.rule_subrank
    FROM admitted t
    JOIN review_matches m ON m.run = t.run AND m.trade_id = t.trade_id
    QUALIFY row_number() OVER (PARTITION BY t.run, t.trade_id, m.sample_type ORDER BY m.rule_rank, m.rule_subrank) = 1
    UNION ALL
    SELECT *, 'NEW_ACCOUNT', 401, 1, NULL
    FROM admitted
    WHERE new_plan
    QUALIFY row_number() OVER (PARTITION BY run, group_code, plan_id ORDER BY trade_date, trade_id) = 1
)
SELECT
    c.*, g.branch_name AS group_name, g.branch_status AS group_status, g.manager_name AS group_manager,
    g.dealer_code AS group_dealer_code,
    row_number() OVER (
        PARTITION BY run, group_code, sample_type, rep_code
        ORDER BY rule_rank, rule_subrank, gross_amount DESC NULLS LAST, trade_id
    )::INT AS sample_sequence,
    count(*) OVER (PARTITION BY run, group_code, sample_type) >= if(sample_type = 'SUPERVISION', 10, 5) AS gate_open,
    gate_open AND sample_sequence <= if(sample_type = 'SUPERVISION', 3, 1) AS selected
FROM candidates c
JOIN clean_branches g ON g.branch_code = c.group_code
