-- uses: review_approvals
SELECT * EXCLUDE (run) FROM review_approvals WHERE run = 'current'
