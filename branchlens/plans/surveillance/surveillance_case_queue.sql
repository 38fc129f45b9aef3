-- uses: surveillance_findings, clean_investors, trade_sample
SELECT
    client_id, branch_id, rep_code, string_agg(DISTINCT check_name, ',' ORDER BY check_name) AS checks,
    count(DISTINCT check_name)::INT AS check_count, count(*) AS finding_count,
    client_id IN (SELECT client_id FROM trade_sample) AS sampled,
    row_number() OVER (
        PARTITION BY branch_id ORDER BY check_count DESC, finding_count DESC, client_id
    )::INT AS queue_position
FROM surveillance_findings
LEFT JOIN clean_investors USING (client_id)
WHERE client_id IS NOT NULL
GROUP BY client_id, branch_id, rep_code
