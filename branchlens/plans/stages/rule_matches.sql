-- uses: review_matches
SELECT * EXCLUDE (run) FROM review_matches WHERE run = 'current'
