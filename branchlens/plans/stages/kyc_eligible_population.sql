-- uses: kyc_change_events, branch_scope
WITH admitted AS (
    SELECT
        group_code, branch_id, rep_id, if(age >= 70, 'SENIOR', 'REGULAR') AS cohort,
        event_id, client_id, plan_id, account_id, event_time
    FROM kyc_change_events
    JOIN branch_scope USING (branch_id)
    WHERE group_code IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY branch_id) >= 5
)
SELECT *, row_number() OVER queue::INT AS sample_sequence, sample_sequence = 1 AS selected
FROM admitted
WINDOW queue AS (
    PARTITION BY group_code, rep_id, cohort
    ORDER BY event_time DESC, event_id DESC, client_id DESC, plan_id DESC NULLS LAST, account_id DESC NULLS LAST
)
