SELECT *
FROM (
    SELECT
        trade_id, order_id, branch_id, entry_date, entry_date + INTERVAL 48 HOURS AS due_at,
        (SELECT min(tier1_date) FROM order_reviews o WHERE o.order_id = t.order_id AND tier1_user_id IS NOT NULL)
            AS first_review
    FROM trades t
    WHERE order_id IS NOT NULL
)
WHERE due_at < TIMESTAMP '2026-10-01' AND (first_review IS NULL OR first_review > due_at)
