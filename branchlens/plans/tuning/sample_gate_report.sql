-- uses: eligible_population
WITH gates AS (
    SELECT DISTINCT
        group_code, unnest(['SUPERVISION', 'DIRECT', 'SENIOR', 'NEW_ACCOUNT']) AS sample_type,
        unnest([10, 5, 5, 5]) AS gate_minimum, unnest([3, 1, 1, 1]) AS quota
    FROM branch_scope
    WHERE group_code IS NOT NULL
), queued AS (
    SELECT *, count(*) OVER (PARTITION BY group_code, sample_type, rep_code) AS waiting FROM eligible_population
)
SELECT
    group_code, sample_type, count(trade_id) AS candidates, gate_minimum,
    count(trade_id) >= gate_minimum AS gate_open, count(DISTINCT rep_code) AS rep_count,
    count(*) FILTER (selected) AS selected_count, count(DISTINCT rep_code) FILTER (waiting < quota) AS short_reps
FROM gates
LEFT JOIN queued USING (group_code, sample_type)
GROUP BY group_code, sample_type, gate_minimum
