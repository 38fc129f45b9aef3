-- uses: review_queues
WITH scenarios AS (
    SELECT DISTINCT run, threshold_pct, group_code
    FROM review_approvals
    JOIN review_scopes USING (run, group_code)
    WHERE run IN ('halved', 'current', 'doubled')
), samples AS (
    SELECT
        s.threshold_pct, s.group_code, count(trade_id) AS candidates,
        coalesce(list(trade_id) FILTER (selected), []) AS picks
    FROM scenarios s
    LEFT JOIN review_queues q ON q.run = s.run AND q.group_code = s.group_code AND q.sample_type = 'SUPERVISION'
    GROUP BY ALL
)
SELECT
    s.threshold_pct, s.group_code, s.candidates, len(s.picks) AS selected_count,
    len(s.picks) - len(list_intersect(s.picks, today.picks)) AS added,
    len(today.picks) - len(list_intersect(s.picks, today.picks)) AS dropped
FROM samples s
JOIN samples today ON today.group_code = s.group_code AND today.threshold_pct = 100
