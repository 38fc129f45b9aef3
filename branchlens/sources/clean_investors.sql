SELECT * REPLACE (
    upper(rtrim(tax_id, ' ')) AS tax_id,
    upper(rtrim(client_status, ' ')) AS client_status,
    upper(rtrim(jurisdiction, ' ')) AS jurisdiction,
    upper(rtrim(dealer_code, ' ')) AS dealer_code,
    upper(rtrim(rep_code, ' ')) AS rep_code,
    upper(rtrim(knowledge_code, ' ')) AS knowledge_code
)
FROM investors
