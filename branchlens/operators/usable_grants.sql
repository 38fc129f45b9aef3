SELECT g.*, u.user_name
FROM approver_grants g
JOIN staff_users u ON u.user_id = g.user_id
WHERE g.is_primary = 1 AND u.branch_id <> 0
