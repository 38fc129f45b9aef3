-- uses: clean_branches, trades_of_year
SELECT
    b.branch_id, b.branch_code, b.branch_status, nullif(trim(b.parent_code, ' '), '') AS parent_code,
    CASE
        WHEN coalesce(b.parent_code, '') = '' THEN 'NO_PARENT'
        WHEN p.branch_id IS NULL THEN 'UNKNOWN_PARENT'
        WHEN p.branch_type IS DISTINCT FROM 'M' THEN 'PARENT_NOT_MAIN'
    END AS problem,
    (SELECT count(*) FROM trades_of_year t WHERE t.branch_id = b.branch_id) AS trade_count
FROM clean_branches b
LEFT JOIN clean_branches p ON p.branch_code = trim(b.parent_code, ' ')
WHERE b.branch_type = 'S' AND problem IS NOT NULL
