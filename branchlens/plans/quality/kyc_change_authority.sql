-- uses: kyc_change_events, usable_grants
SELECT DISTINCT
    e.event_id, e.client_id, e.plan_id, e.account_id, c.user_id, u.user_name, e.branch_id, e.rep_id, e.event_time,
    e.change_type,
    CASE
        WHEN c.user_id IS NULL THEN 'NO_USER'
        WHEN u.branch_id = 0 THEN 'HEAD_OFFICE'
        WHEN EXISTS (
            FROM usable_grants g
            WHERE g.user_id = c.user_id AND g.branch_id = e.branch_id AND coalesce(g.rep_id, 0) IN (0, e.rep_id)
        ) THEN 'BRANCH_MANAGER'
        ELSE 'NO_MATCH'
    END AS authority,
    coalesce(u.branch_id = e.branch_id, FALSE) AS own_branch
FROM kyc_change_events e
JOIN eligible_changes c ON c.event_id = e.event_id AND c.client_id = e.client_id
    AND c.plan_id IS NOT DISTINCT FROM e.plan_id AND c.account_id IS NOT DISTINCT FROM e.account_id
LEFT JOIN staff_users u ON u.user_id = c.user_id
