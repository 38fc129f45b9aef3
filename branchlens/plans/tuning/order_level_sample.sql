-- uses: review_queues
WITH representatives AS (
    SELECT * EXCLUDE (sample_sequence)
    FROM review_queues
    WHERE run = 'current'
    QUALIFY row_number() OVER (
        PARTITION BY group_code, sample_type, order_id
        ORDER BY rule_rank, rule_subrank, gross_amount DESC NULLS LAST, trade_id
    ) = 1
), queued AS (
    SELECT *, row_number() OVER (
        PARTITION BY group_code, sample_type, rep_code
        ORDER BY rule_rank, rule_subrank, gross_amount DESC NULLS LAST, trade_id
    )::INT AS sample_sequence
    FROM representatives
    QUALIFY count(*) OVER (PARTITION BY group_code, sample_type) >= if(sample_type = 'SUPERVISION', 10, 5)
)
SELECT
    group_code, sample_type, rep_code, sample_sequence, rule_id, trade_id, order_id, client_id, plan_id,
    trade_date, gross_amount
FROM queued
WHERE sample_sequence <= if(sample_type = 'SUPERVISION', 3, 1)
