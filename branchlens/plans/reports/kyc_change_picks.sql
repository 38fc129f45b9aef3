-- uses: kyc_change_events, review_scopes
-- The change sample under both kinds of scope.
WITH events AS (
    SELECT s.run, s.group_code, e.*, coalesce(e.age >= 70, FALSE) AS senior
    FROM kyc_change_events e
    JOIN review_scopes s ON s.branch_id = e.branch_id AND s.run IN ('current', 'individual')
    QUALIFY count(*) OVER (PARTITION BY s.run, e.branch_id) >= 5
), picks AS (
    SELECT *
    FROM events
    QUALIFY row_number() OVER (
        PARTITION BY run, group_code, rep_id, senior
        ORDER BY event_time DESC, event_id DESC, client_id DESC, plan_id DESC NULLS LAST, account_id DESC NULLS LAST
    ) = 1
)
SELECT
    k.run, k.group_code, b.branch_code, b.branch_name, b.branch_status, b.manager_name AS branch_manager,
    b.dealer_code AS branch_dealer_code, a.rep_code, a.rep_name, a.client_name,
    a.event_id, a.changed_at, a.client_id, a.plan_id, a.account_id, a.user_id, a.login_name, a.activity,
    a.table_name, a.field_name, a.field_type, a.old_value, a.new_value,
    k.event_time, a.birth_date, a.age, a.client_setup, p.plan_setup, k.change_type,
    if(k.senior, if(k.change_type = 'KYC Update', 'KYC Update Senior 70+', 'New Plan/Client Senior 70+'), 'KYC')
        AS sample_type,
    1 AS sample_sequence
FROM picks k
JOIN eligible_changes a ON a.event_id = k.event_id
JOIN review_scopes s ON s.run = k.run AND s.group_code = k.group_code AND s.branch_id = a.branch_id
JOIN clean_branches b ON b.branch_id = a.branch_id
LEFT JOIN plans p ON p.plan_id = a.plan_id
