-- uses: clean_investors, clean_reps, client_kyc_profile
SELECT
    i.client_id, i.branch_id, i.rep_id, r.rep_code, r.first_name || ' ' || r.last_name AS rep_name,
    c.client_name, i.birth_date, i.client_setup,
    (2026 - year(i.birth_date) - (strftime(i.birth_date, '%m%d%H%M%S%f') > '1001000000000000')::INT)::INT AS age
FROM clean_investors i
JOIN client_kyc_profile c ON c.client_id = i.client_id
LEFT JOIN clean_reps r ON r.rep_id = i.rep_id
