-- uses: clean_order_reviews
SELECT *
FROM clean_order_reviews
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY archived DESC, snapshot_id DESC, order_entry_date DESC NULLS LAST, review_id DESC
) = 1
