-- uses: review_queues
SELECT
    group_code, sample_type, rep_code, sample_sequence, rule_id, trade_id, order_id, client_id, plan_id,
    trade_date, gross_amount
FROM review_queues
WHERE run = 'current' AND selected AND sample_type = 'DIRECT'
