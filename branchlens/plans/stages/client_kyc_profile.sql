-- uses: clean_investors, clean_reps, clean_code_labels
SELECT
    client_id,
    if(regexp_matches(tax_id, '[^0 ]'), last_name || ', ' || first_name, registered_name) AS client_name,
    client_status, client_setup, client_stop, dealer_code, jurisdiction,
    nullif(i.birth_date, TIMESTAMP '1900-01-01') AS birth_date,
    if(i.birth_date <> TIMESTAMP '1900-01-01', 2026 - year(i.birth_date), 0)::INT AS age,
    (SELECT label FROM clean_code_labels WHERE code_set = 'INCOME' AND code = income_code::VARCHAR) AS income,
    (SELECT label FROM clean_code_labels WHERE code_set = 'WORTH' AND code = net_worth_code::VARCHAR) AS net_worth,
    coalesce(
        MAP {'N': 'Poor', 'M': 'Fair', 'H': 'Good', 'E': 'Excellent'}[trim(knowledge_code, ' ')],
        trim(knowledge_code, ' ')
    ) AS knowledge,
    EXISTS (FROM clean_reps r WHERE r.tax_id = i.tax_id AND r.tax_id <> '') AS advisor_owned
FROM clean_investors i
