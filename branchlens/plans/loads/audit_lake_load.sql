SELECT *, date_trunc('month', changed_at)::DATE AS change_month
FROM audit_log
WHERE changed_at >= TIMESTAMP '2026-01-01' AND changed_at < TIMESTAMP '2026-10-01'
