-- uses: trades_of_year, trade_population, approved_trades, eligible_population
WITH staged AS (
    SELECT
        branch_id,
        CASE
            WHEN (branch_id IN (SELECT branch_id FROM branch_scope WHERE group_code IS NOT NULL)) IS NOT TRUE
                THEN 'OUT_OF_SCOPE'
            WHEN client_id IN (SELECT client_id FROM client_kyc_profile WHERE advisor_owned) THEN 'ADVISOR_OWNED'
            WHEN trade_id NOT IN (SELECT trade_id FROM trade_population) THEN 'NOT_REPORTABLE'
            WHEN trade_id NOT IN (SELECT trade_id FROM approved_trades) THEN 'NOT_APPROVED'
            WHEN trade_id NOT IN (SELECT trade_id FROM eligible_population) THEN 'NO_RULE'
            WHEN trade_id NOT IN (SELECT trade_id FROM eligible_population WHERE selected) THEN 'NOT_SELECTED'
            ELSE 'SELECTED'
        END AS stage
    FROM trades_of_year
)
SELECT branch_id, stage, count(*) AS trade_count
FROM staged
GROUP BY ALL
