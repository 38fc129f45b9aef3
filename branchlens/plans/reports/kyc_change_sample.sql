-- uses: kyc_change_picks
SELECT * EXCLUDE (run) FROM kyc_change_picks WHERE run = 'current'
