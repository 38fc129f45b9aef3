-- uses: review_populations, review_orders, usable_grants
SELECT
    t.run, t.trade_id, t.group_code, t.rep_code, if(o.archived, 'ARCHIVE', 'SNAPSHOT') AS order_source,
    o.review_id, o.order_id, o.order_trade_date, o.order_amount, o.snapshot_id, o.order_type, o.order_entry_date,
    o.tier1_user_id, g.user_name AS reviewer_name, o.branch_code AS approver_branch_code,
    g.user_id AS approver_user_id, g.user_name AS approver_name,
    coalesce(max(g.rep_id) FILTER (g.rep_id = t.rep_id), 0) AS approver_rep_id, 'BRANCH_MANAGER' AS approval_label,
    o.tier1_action, o.tier1_date, o.tier2_action, o.tier2_date
FROM review_populations t
JOIN review_orders o ON o.run = t.run AND o.group_code = t.group_code AND o.order_id = t.order_id
JOIN usable_grants g ON g.branch_id = o.branch_id AND g.user_id = o.tier1_user_id
WHERE o.tier1_primary = 1 AND coalesce(g.rep_id, 0) IN (0, t.rep_id)
GROUP BY ALL
