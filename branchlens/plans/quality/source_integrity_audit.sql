-- uses: clean_order_reviews, clean_branches, clean_investors, clean_reps
WITH links (source_table, source_column, value, known) AS (
    SELECT 'trades', 'order_id', order_id::VARCHAR, order_id IN (SELECT order_id FROM order_reviews)
    FROM trades
    UNION ALL
    SELECT 'trades', 'branch_id', branch_id::VARCHAR, branch_id IN (SELECT branch_id FROM branches)
    FROM trades
    UNION ALL
    SELECT 'trades', 'client_id', client_id::VARCHAR, client_id IN (SELECT client_id FROM investors)
    FROM trades
    UNION ALL
    SELECT 'trades', 'plan_id', plan_id::VARCHAR, plan_id IN (SELECT plan_id FROM plans)
    FROM trades
    UNION ALL
    SELECT 'trades', 'variant_id', variant_id::VARCHAR, variant_id IN (SELECT variant_id FROM fund_variants)
    FROM trades
    UNION ALL
    SELECT 'order_reviews', 'branch_code', branch_code::VARCHAR, branch_code IN (SELECT branch_code FROM clean_branches)
    FROM clean_order_reviews
    UNION ALL
    SELECT 'order_reviews', 'tier1_user_id', tier1_user_id::VARCHAR, tier1_user_id IN (SELECT user_id FROM staff_users)
    FROM order_reviews
    UNION ALL
    SELECT 'audit_log', 'client_id', client_id::VARCHAR, client_id IN (SELECT client_id FROM investors)
    FROM audit_log
    UNION ALL
    SELECT 'audit_log', 'plan_id', plan_id::VARCHAR, plan_id IN (SELECT plan_id FROM plans)
    FROM audit_log
    UNION ALL
    SELECT 'plan_balances', 'plan_id', plan_id::VARCHAR, plan_id IN (SELECT plan_id FROM plans)
    FROM plan_balances
    UNION ALL
    SELECT 'plan_balances', 'branch_id', branch_id::VARCHAR, branch_id IN (SELECT branch_id FROM branches)
    FROM plan_balances
    UNION ALL
    SELECT 'investors', 'rep_code', rep_code::VARCHAR, rep_code IN (SELECT rep_code FROM clean_reps)
    FROM clean_investors
    UNION ALL
    SELECT 'investors', 'branch_id', branch_id::VARCHAR, branch_id IN (SELECT branch_id FROM branches)
    FROM investors
    UNION ALL
    SELECT 'approver_grants', 'branch_id', branch_id::VARCHAR, branch_id IN (SELECT branch_id FROM branches)
    FROM approver_grants
    UNION ALL
    SELECT 'approver_grants', 'user_id', user_id::VARCHAR, user_id IN (SELECT user_id FROM staff_users)
    FROM approver_grants
)
SELECT
    source_table, source_column, count(*) AS row_count, count(*) - count(value) AS null_rows,
    count(value) FILTER (known IS NOT TRUE) AS orphan_rows,
    count(DISTINCT value) FILTER (known IS NOT TRUE) AS orphan_values
FROM links
GROUP BY ALL
