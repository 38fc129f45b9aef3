-- uses: clean_order_reviews
SELECT
    order_id, count(*) FILTER (NOT archived) AS current_rows, count(*) FILTER (archived) AS archive_rows,
    count(DISTINCT review_id) AS review_ids, count(DISTINCT branch_code) AS branch_codes,
    min(review_id) = max(review_id) AS ids_agree
FROM clean_order_reviews
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) >= 2
