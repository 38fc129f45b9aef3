SELECT * REPLACE (
    upper(rtrim(activity, ' ')) AS activity,
    upper(rtrim(table_name, ' ')) AS table_name,
    upper(rtrim(field_name, ' ')) AS field_name,
    upper(rtrim(field_type, ' ')) AS field_type
)
FROM audit_log
