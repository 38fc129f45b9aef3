-- uses: review_approvals, review_matches
WITH reviewed AS (
    SELECT t.*, o.branch_code AS order_branch_code, o.branch_id AS order_branch_id, o.tier1_user_id, o.tier1_primary
    FROM review_populations t
    JOIN review_orders o ON o.run = t.run AND o.group_code = t.group_code AND o.order_id = t.order_id
    WHERE t.run = 'current' AND o.tier1_user_id IS NOT NULL
), candidates AS (
    SELECT t.*, m.sample_type, m.rule_id, m.rule_rank, m.rule_subrank
    FROM reviewed t
    JOIN review_matches m ON m.run = t.run AND m.trade_id = t.trade_id
    QUALIFY row_number() OVER (PARTITION BY t.trade_id, m.sample_type ORDER BY m.rule_rank, m.rule_subrank) = 1
    UNION ALL
    SELECT *, 'NEW_ACCOUNT', 401, 1, NULL
    FROM reviewed
    WHERE new_plan
    QUALIFY row_number() OVER (PARTITION BY group_code, plan_id ORDER BY trade_date, trade_id) = 1
), picks AS (
    SELECT *, row_number() OVER (
        PARTITION BY group_code, sample_type, rep_code
        ORDER BY rule_rank, rule_subrank, gross_amount DESC NULLS LAST, trade_id
    )::INT AS sample_sequence
    FROM candidates
    QUALIFY count(*) OVER (PARTITION BY group_code, sample_type) >= if(sample_type = 'SUPERVISION', 10, 5)
        AND sample_sequence <= if(sample_type = 'SUPERVISION', 3, 1)
)
SELECT
    p.group_code, p.branch_code, p.sample_type, p.trade_id, p.order_id, p.client_id, p.rep_code, p.gross_amount,
    p.rule_id, p.sample_sequence, p.order_branch_code, p.tier1_user_id, u.user_name AS reviewer_name, a.approver_rep_id,
    coalesce(a.approval_label, if(u.branch_id = 0, 'HEAD_OFFICE', 'NO_MATCH')) AS approval_label,
    CASE
        WHEN p.tier1_primary = 1 AND EXISTS (
            FROM usable_grants g WHERE g.branch_id = p.order_branch_id AND g.user_id = p.tier1_user_id
        ) THEN 'BRANCH_MANAGER'
        WHEN u.branch_id = 0 THEN 'HEAD_OFFICE'
        ELSE 'NO_MATCH'
    END AS any_rep_label
FROM picks p
LEFT JOIN review_approvals a ON a.run = p.run AND a.trade_id = p.trade_id
LEFT JOIN staff_users u ON u.user_id = p.tier1_user_id
