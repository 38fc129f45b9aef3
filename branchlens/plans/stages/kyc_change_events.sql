-- uses: eligible_changes
SELECT
    event_id, client_id, plan_id, account_id, branch_id, rep_id, rep_code, rep_name, client_name,
    changed_at AS event_time, age,
    CASE changed_at::DATE
        WHEN client_setup::DATE THEN 'New Client'
        WHEN plan_setup::DATE THEN 'New Plan'
        ELSE 'KYC Update'
    END AS change_type
FROM eligible_changes
LEFT JOIN plans USING (plan_id)
QUALIFY row_number() OVER (PARTITION BY event_id, client_id, plan_id, account_id ORDER BY changed_at) = 1
