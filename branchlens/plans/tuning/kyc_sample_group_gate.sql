-- uses: kyc_change_events, branch_scope
SELECT
    group_code, rep_id, count(*) OVER (PARTITION BY group_code) AS group_events,
    event_id, client_id, plan_id, account_id, branch_id, event_time, change_type
FROM kyc_change_events
JOIN branch_scope USING (branch_id)
WHERE group_code IS NOT NULL
QUALIFY group_events >= 5 AND row_number() OVER (
    PARTITION BY group_code, rep_id
    ORDER BY event_time DESC, event_id DESC, client_id DESC, plan_id DESC NULLS LAST, account_id DESC NULLS LAST
) = 1
