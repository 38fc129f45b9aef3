-- uses: trades_of_year, standing_orders
SELECT
    trade_id,
    unnest(
        if(tier2_action = 'REJECT' OR coalesce(tier2_action, '') = '' AND tier1_action = 'REJECT', ['REJECTED'], [])
        || if(nullif(entry_user_id, 0) = tier1_user_id, ['SELF_REVIEWED'], [])
        || if(tier1_user_id = tier2_user_id, ['ONE_USER_BOTH_TIERS'], [])
        || if(tier1_date::DATE > settlement_date::DATE, ['REVIEWED_AFTER_SETTLEMENT'], [])
    ) AS finding,
    order_id, branch_id, trade_date, gross_amount, tier1_user_id
FROM trades_of_year
JOIN standing_orders USING (order_id)
