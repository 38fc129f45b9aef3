-- uses: eligible_changes
SELECT * EXCLUDE (birth_date, client_setup) FROM eligible_changes
