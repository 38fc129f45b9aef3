-- uses: clean_branches, trades_of_year
WITH RECURSIVE parents AS (
    SELECT b.branch_id, b.branch_code, p.branch_id AS parent_id
    FROM clean_branches b
    LEFT JOIN clean_branches p ON p.branch_code = nullif(trim(b.parent_code, ' '), '') AND p.branch_id <> b.branch_id
), above (branch_id, ancestor_id) AS (
    SELECT branch_id, branch_id FROM parents
    UNION
    SELECT a.branch_id, p.parent_id
    FROM above a
    JOIN parents p ON p.branch_id = a.ancestor_id AND p.parent_id IS NOT NULL
)
SELECT
    b.branch_code,
    max(p.branch_code) FILTER (p.parent_id IS NULL) AS top_code,
    if(top_code IS NULL, NULL, count(*) - 1)::INT AS depth,
    (SELECT count(*) FROM above s JOIN trades_of_year t USING (branch_id) WHERE s.ancestor_id = b.branch_id)
        AS subtree_trades
FROM parents b
JOIN above a ON a.branch_id = b.branch_id
JOIN parents p ON p.branch_id = a.ancestor_id
GROUP BY b.branch_id, b.branch_code
