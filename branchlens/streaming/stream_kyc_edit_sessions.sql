-- uses: clean_audit_log
WITH starts AS (
    SELECT client_id, changed_at AS session_start
    FROM (SELECT DISTINCT client_id, changed_at FROM audit_log WHERE client_id IS NOT NULL AND changed_at IS NOT NULL)
    QUALIFY (changed_at <= lag(changed_at) OVER (PARTITION BY client_id ORDER BY changed_at) + INTERVAL 30 MINUTES)
        IS NOT TRUE
)
SELECT
    a.client_id, session_start, max(changed_at) AS session_end, count(DISTINCT event_id) AS event_count,
    count(DISTINCT table_name) AS table_count
FROM clean_audit_log a
ASOF JOIN starts s ON s.client_id = a.client_id AND a.changed_at >= s.session_start
GROUP BY ALL
