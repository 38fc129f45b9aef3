-- uses: clean_audit_log
WITH settled AS (
    SELECT *
    FROM clean_audit_log
    WHERE client_id IS NOT NULL AND table_name IS NOT NULL AND field_name IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY client_id, plan_id, table_name, field_name, changed_at
        ORDER BY event_id DESC, new_value DESC NULLS LAST
    ) = 1
)
SELECT
    client_id, plan_id, table_name, field_name, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY client_id, plan_id, table_name, field_name ORDER BY changed_at) AS valid_to,
    event_id, new_value AS field_value
FROM settled
