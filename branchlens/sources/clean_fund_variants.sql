SELECT * REPLACE (
    upper(rtrim(fund_code, ' ')) AS fund_code,
    upper(rtrim(load_type, ' ')) AS load_type,
    upper(rtrim(fund_type, ' ')) AS fund_type
)
FROM fund_variants
