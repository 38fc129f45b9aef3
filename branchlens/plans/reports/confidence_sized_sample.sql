-- uses: eligible_population
WITH RECURSIVE counted AS (
    SELECT
        group_code, sample_type, rep_code, trade_id, rule_id,
        count(*) OVER (PARTITION BY group_code, sample_type) AS population,
        count(*) OVER (PARTITION BY group_code, sample_type, rep_code) AS rep_candidates,
        row_number() OVER (PARTITION BY group_code, sample_type, rep_code ORDER BY md5('42:' || trade_id)) AS place
    FROM eligible_population
    WHERE gate_open
), draws AS (
    SELECT DISTINCT population, (population + 19) // 20 AS tolerable, 0::BIGINT AS drawn, 1::DOUBLE AS missed
    FROM counted
    UNION ALL
    SELECT population, tolerable, drawn + 1, missed * (population - tolerable - drawn) / (population - drawn)
    FROM draws
    WHERE round(missed, 13) > 0.05
)
SELECT
    group_code, sample_type, population, tolerable, required, rep_code, rep_candidates,
    ceil(required * rep_candidates / population)::BIGINT AS rep_quota, trade_id, rule_id, place::INT AS sample_sequence
FROM counted
JOIN (SELECT population, tolerable, max(drawn) AS required FROM draws GROUP BY ALL) USING (population)
WHERE place <= rep_quota
