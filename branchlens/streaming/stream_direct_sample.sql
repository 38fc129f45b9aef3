-- uses: trades_of_year, clean_investors
WITH candidates AS (
    SELECT
        t.branch_id, rep_code, trade_id, gross_amount,
        CASE
            WHEN trade_code IN (2111, 2211) THEN 201
            WHEN trade_code IN (7111, 7211, 7312, 7313, 7314, 7315) THEN 202
            WHEN trade_code IN (2260, 4511, 4611, 6511, 6611) THEN 203
        END AS rule_id
    FROM trades_of_year t
    JOIN clean_investors USING (client_id)
    WHERE wire_number IS NULL AND t.branch_id IS NOT NULL AND net_amount IS NOT NULL AND rep_code IS NOT NULL
        AND rule_id IS NOT NULL
)
SELECT branch_id, rep_code, count(*) OVER (PARTITION BY branch_id) AS branch_candidates, trade_id, rule_id, gross_amount
FROM candidates
QUALIFY branch_candidates >= 5 AND row_number() OVER (
    PARTITION BY branch_id, rep_code ORDER BY rule_id, gross_amount DESC NULLS LAST, trade_id
) = 1
