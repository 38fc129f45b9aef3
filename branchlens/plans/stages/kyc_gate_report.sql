-- uses: kyc_change_events, branch_scope
SELECT
    group_code, branch_code, count(event_id) FILTER (age < 70 OR age IS NULL) AS regular_events,
    count(event_id) FILTER (age >= 70) AS senior_events, count(event_id) >= 5 AS gate_open
FROM branch_scope
LEFT JOIN kyc_change_events USING (branch_id)
WHERE group_code IS NOT NULL
GROUP BY ALL
