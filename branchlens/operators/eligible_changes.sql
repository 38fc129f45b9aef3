-- uses: clean_audit_log, audited_clients
SELECT *
FROM clean_audit_log
JOIN audited_clients USING (client_id)
WHERE changed_at >= TIMESTAMP '2026-01-01' AND changed_at < TIMESTAMP '2026-10-01'
    AND regexp_matches(new_value, '[^ ]')
    AND NOT regexp_matches(field_name, '^USER_SYSID$|_DT|DATE')
    AND table_name IN (
        'KYC', 'KYC_PLN', 'IVR', 'IVR_MKTG', 'PLN', 'PLN_BENE', 'PLN_COLLATERAL',
        'CET_ADR', 'CET_EFT', 'CET_PHN', 'CET_FOREIGN_TAX', 'CET_FOREIGN_TAX_STATUS'
    )
