-- uses: clean_investors
WITH openers AS (
    SELECT t.*, p.plan_setup
    FROM trades t
    JOIN plans p ON p.plan_id = t.plan_id
    WHERE p.plan_setup >= TIMESTAMP '2026-01-01' AND p.plan_setup < TIMESTAMP '2026-10-01'
        AND t.trade_date < TIMESTAMP '2026-10-01'
    QUALIFY row_number() OVER (PARTITION BY t.plan_id ORDER BY t.trade_date, t.trade_id) = 1
)
SELECT
    o.branch_id, rep_code, count(*) OVER (PARTITION BY o.branch_id) AS new_plans,
    plan_id, plan_setup, trade_id, trade_code, variant_id, trade_date, gross_amount
FROM openers o
JOIN clean_investors USING (client_id)
WHERE o.branch_id IS NOT NULL AND rep_code IS NOT NULL
QUALIFY new_plans >= 5
    AND row_number() OVER (PARTITION BY o.branch_id, rep_code ORDER BY gross_amount DESC NULLS LAST, trade_id) = 1
