SELECT * REPLACE (
    upper(rtrim(rep_code, ' ')) AS rep_code,
    upper(rtrim(tax_id, ' ')) AS tax_id,
    upper(rtrim(dealer_code, ' ')) AS dealer_code
)
FROM reps
