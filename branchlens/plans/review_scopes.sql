-- uses: branch_scope
-- Every trade review that some job runs, with the branches it covers.
SELECT runs.*, branch_id, branch_code, if(alone, branch_code, s.group_code) AS group_code
FROM (
    VALUES
        ('current', 'current', FALSE, TIMESTAMP '2026-01-01', TIMESTAMP '2026-10-01', 100),
        ('individual', 'current', TRUE, TIMESTAMP '2026-01-01', TIMESTAMP '2026-10-01', 100),
        ('approved', 'approved', FALSE, TIMESTAMP '2025-10-01', TIMESTAMP '2026-10-01', 100),
        ('flat', 'flat', TRUE, TIMESTAMP '2025-10-01', TIMESTAMP '2026-10-01', 100),
        ('april', 'current', FALSE, TIMESTAMP '2026-01-01', TIMESTAMP '2026-04-01', 100),
        ('july', 'current', FALSE, TIMESTAMP '2026-01-01', TIMESTAMP '2026-07-01', 100),
        ('halved', 'current', FALSE, TIMESTAMP '2026-01-01', TIMESTAMP '2026-10-01', 50),
        ('doubled', 'current', FALSE, TIMESTAMP '2026-01-01', TIMESTAMP '2026-10-01', 200)
) runs (run, policy, alone, period_from, period_to, threshold_pct)
JOIN branch_scope s ON alone OR s.group_code IS NOT NULL
