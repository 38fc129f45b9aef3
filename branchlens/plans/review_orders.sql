-- uses: review_scopes, standing_orders
WITH versions AS (
    SELECT 'current' AS policy, * FROM clean_order_reviews
    UNION ALL
    SELECT 'approved', * FROM standing_orders
)
SELECT s.run, s.group_code, s.branch_id, v.*
FROM versions v
JOIN review_scopes s ON s.policy = v.policy AND s.branch_code = v.branch_code
WHERE v.order_entry_date >= s.period_from AND v.order_entry_date < s.period_to
QUALIFY row_number() OVER (
    PARTITION BY s.run, s.group_code, v.order_id
    ORDER BY v.archived DESC, v.snapshot_id DESC, v.order_entry_date DESC, v.review_id DESC
) = 1
