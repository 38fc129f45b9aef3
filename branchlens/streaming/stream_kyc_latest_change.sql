-- uses: eligible_changes
SELECT rep_id, if(age >= 70, 'SENIOR', 'REGULAR') AS cohort, event_id, client_id, changed_at
FROM eligible_changes
QUALIFY row_number() OVER (PARTITION BY rep_id, cohort ORDER BY changed_at DESC, event_id DESC, client_id DESC) = 1
