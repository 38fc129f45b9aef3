-- uses: bank_change_before_redemption, redeem_and_rebuy, senior_account_drain, split_purchases, unsuitable_purchases
SELECT 'bank_change_before_redemption' AS check_name, client_id FROM bank_change_before_redemption
UNION ALL
SELECT 'redeem_and_rebuy', client_id FROM redeem_and_rebuy JOIN trades USING (trade_id)
UNION ALL
SELECT 'senior_account_drain', client_id FROM senior_account_drain
UNION ALL
SELECT 'split_purchases', client_id FROM split_purchases
UNION ALL
SELECT 'unsuitable_purchases', client_id FROM unsuitable_purchases
