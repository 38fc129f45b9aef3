-- uses: standing_orders
SELECT
    order_id, if(archived, 'ARCHIVE', 'SNAPSHOT') AS order_source,
    CASE
        WHEN NOT archived THEN 'KEPT'
        WHEN EXISTS (FROM order_reviews c WHERE c.order_id = o.order_id AND NOT c.archived) THEN 'REPLACED'
        ELSE 'INSERTED'
    END AS merge_action,
    review_id, snapshot_id, branch_code, order_type, order_amount, order_trade_date, order_entry_date,
    tier1_user_id, tier1_primary, tier1_action, tier1_date, tier2_user_id, tier2_action, tier2_date
FROM standing_orders o
