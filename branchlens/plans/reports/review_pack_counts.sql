-- uses: trade_sample, kyc_change_sample, trade_blotter, leveraged_plans, approver_directory
WITH lines (branch_code, report) AS (
    SELECT branch_code, 'trade_sample' FROM trade_sample
    UNION ALL SELECT branch_code, 'kyc_change_sample' FROM kyc_change_sample
    UNION ALL SELECT branch_code, 'trade_blotter' FROM trade_blotter
    UNION ALL SELECT branch_code, 'leveraged_plans' FROM leveraged_plans
    UNION ALL SELECT branch_code, 'approver_directory' FROM approver_directory
)
SELECT group_code, report, count(lines.branch_code) AS row_count
FROM (SELECT *, unnest((SELECT list(DISTINCT report) FROM lines)) AS report FROM branch_scope)
LEFT JOIN lines USING (branch_code, report)
WHERE group_code IS NOT NULL
GROUP BY ALL
