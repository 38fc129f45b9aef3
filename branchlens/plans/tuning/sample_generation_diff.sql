-- uses: review_queues
SELECT
    sample_type, trade_id, rep_code,
    max(sample_sequence) FILTER (run = 'flat') AS flat_sequence,
    max(sample_sequence) FILTER (run = 'approved') AS approved_sequence,
    max(sample_sequence) FILTER (run = 'current') AS current_sequence,
    count(*) = 3 AS in_all
FROM review_queues
WHERE selected AND run IN ('flat', 'approved', 'current')
GROUP BY ALL
