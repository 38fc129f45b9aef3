-- uses: clean_branches
SELECT
    b.branch_id, b.branch_code, head.branch_code AS group_code,
    CASE WHEN head.branch_id = b.branch_id THEN 'MAIN' WHEN head.branch_id IS NOT NULL THEN 'SUB_BRANCH' END
        AS scope_source
FROM clean_branches b
LEFT JOIN clean_branches head
    ON b.branch_status = 'A'
    AND head.branch_type IS DISTINCT FROM 'S'
    AND head.branch_code = if(b.branch_type = 'S', nullif(b.parent_code, ''), b.branch_code)
