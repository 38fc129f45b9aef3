SELECT * REPLACE (
    upper(rtrim(branch_code, ' ')) AS branch_code,
    upper(rtrim(branch_type, ' ')) AS branch_type,
    upper(rtrim(branch_status, ' ')) AS branch_status,
    upper(rtrim(parent_code, ' ')) AS parent_code,
    upper(rtrim(manager_code, ' ')) AS manager_code,
    upper(rtrim(dealer_code, ' ')) AS dealer_code,
    upper(rtrim(region_code, ' ')) AS region_code
)
FROM branches
