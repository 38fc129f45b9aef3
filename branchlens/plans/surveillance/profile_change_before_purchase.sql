-- uses: trades_of_year, clean_audit_log
SELECT
    trade_id, plan_id, trade_date, gross_amount, risk_code, event_id, changed_at,
    (trade_date::DATE - changed_at::DATE)::INT AS days_before
FROM trades_of_year
JOIN fund_variants USING (variant_id)
JOIN plans USING (plan_id)
JOIN clean_audit_log USING (plan_id)
WHERE trade_code IN (2111, 2211) AND risk_code IN (35, 40, 45, 50, 100)
    AND table_name = 'KYC_PLN' AND NOT regexp_matches(field_name, '^USER_SYSID$|_DT|DATE')
    AND regexp_matches(new_value, '[^ ]') AND changed_at::DATE IS DISTINCT FROM plan_setup::DATE
    AND days_before BETWEEN 0 AND 14
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY changed_at DESC, event_id DESC) = 1
