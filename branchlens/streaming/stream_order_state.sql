-- uses: standing_orders
SELECT
    order_id, archived, snapshot_id, review_id, branch_code, order_entry_date, tier1_user_id, tier2_user_id,
    if(tier2_user_id IS NULL, if(tier1_user_id IS NULL, 'PENDING', 'BRANCH'), 'HEAD_OFFICE') AS review_status
FROM standing_orders
