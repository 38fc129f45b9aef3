-- uses: trades_of_year, clean_audit_log
SELECT
    trade_id, client_id, trade_date, gross_amount, event_id, changed_at,
    (trade_date::DATE - changed_at::DATE)::INT AS days_before
FROM trades_of_year
JOIN clean_audit_log USING (client_id)
WHERE trade_code IN (7111, 7211, 7312, 7313, 7314, 7315) AND gross_amount >= 10000
    AND table_name = 'CET_EFT' AND field_name = 'BANK_ACCOUNT' AND regexp_matches(new_value, '[^ ]')
    AND days_before BETWEEN 0 AND 30
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY changed_at DESC, event_id DESC) = 1
