-- uses: clean_audit_log
SELECT *, lag(event_id) OVER timeline AS previous_event_id, lag(new_value) OVER timeline AS previous_value
FROM (
    SELECT DISTINCT client_id, plan_id, table_name, field_name, changed_at, event_id, old_value, new_value
    FROM clean_audit_log
    WHERE client_id IS NOT NULL AND table_name IS NOT NULL AND field_name IS NOT NULL AND changed_at IS NOT NULL
)
WINDOW timeline AS (
    PARTITION BY client_id, plan_id, table_name, field_name
    ORDER BY changed_at, event_id, old_value NULLS FIRST, new_value NULLS FIRST
)
QUALIFY previous_event_id IS NOT NULL
    AND nullif(rtrim(old_value, ' '), '') IS DISTINCT FROM nullif(rtrim(previous_value, ' '), '')
