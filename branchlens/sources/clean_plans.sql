SELECT * REPLACE (
    upper(rtrim(plan_code, ' ')) AS plan_code,
    upper(rtrim(plan_status, ' ')) AS plan_status,
    upper(rtrim(administrator, ' ')) AS administrator
)
FROM plans
