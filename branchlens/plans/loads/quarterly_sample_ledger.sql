-- uses: review_queues
SELECT
    period_to::DATE AS as_of, sample_type, trade_id, group_code, rep_code, rule_id, sample_sequence,
    min(period_to::DATE) OVER (PARTITION BY trade_id) AS first_selected
FROM review_queues
WHERE selected AND run IN ('april', 'july', 'current')
