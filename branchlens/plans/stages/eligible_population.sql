-- uses: review_queues
SELECT
    sample_type, trade_id, group_code, rep_code, rule_id, rule_rank, rule_subrank, gross_amount,
    sample_sequence, gate_open, selected
FROM review_queues
WHERE run = 'current'
