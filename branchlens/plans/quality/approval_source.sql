-- uses: standing_orders, trades_of_year, clean_investors, clean_reps, clean_branches, usable_grants
SELECT
    t.trade_id, t.order_id, o.branch_code AS order_branch_code, r.rep_id, o.tier1_user_id,
    CASE
        WHEN u.branch_id = 0 THEN 'HEAD_OFFICE'
        WHEN o.tier1_primary = 1 AND EXISTS (
            FROM usable_grants g
            JOIN clean_branches b ON b.branch_id = g.branch_id
            WHERE b.branch_code = o.branch_code AND g.user_id = o.tier1_user_id
                AND coalesce(g.rep_id, 0) IN (0, r.rep_id)
        ) THEN 'BRANCH_MANAGER'
        ELSE 'NO_MATCH'
    END AS approval_label
FROM trades_of_year t
JOIN standing_orders o ON o.order_id = t.order_id
LEFT JOIN clean_investors i ON i.client_id = t.client_id
LEFT JOIN clean_reps r ON r.rep_code = i.rep_code
LEFT JOIN staff_users u ON u.user_id = o.tier1_user_id
WHERE o.tier1_user_id IS NOT NULL
