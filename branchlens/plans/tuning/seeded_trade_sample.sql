-- uses: eligible_population
SELECT
    sample_type, trade_id, group_code, rep_code, rule_id, draw,
    row_number() OVER queue::INT AS sample_sequence
FROM (SELECT *, md5('42:' || trade_id) AS draw FROM eligible_population WHERE gate_open)
WINDOW queue AS (PARTITION BY group_code, sample_type, rep_code ORDER BY draw, trade_id)
QUALIFY row_number() OVER queue <= if(sample_type = 'SUPERVISION', 3, 1)
