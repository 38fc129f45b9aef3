-- uses: clean_investors, clean_audit_log
WITH details AS (
    SELECT client_id, 'TAX_ID' AS kind, tax_id AS detail FROM clean_investors WHERE regexp_matches(tax_id, '[^0 ]')
    UNION
    SELECT client_id, field_name, lower(rtrim(new_value, ' ')) AS detail
    FROM clean_audit_log
    SEMI JOIN investors USING (client_id)
    WHERE field_name IN ('ADDRESS', 'PHONE', 'BANK_ACCOUNT') AND detail NOT IN ('', 'hold at branch')
)
SELECT DISTINCT a.client_id, b.client_id AS other_id
FROM details a
JOIN details b ON b.kind = a.kind AND b.detail = a.detail AND b.client_id <> a.client_id
