-- uses: trades_of_year, clean_branches
SELECT
    ['FIRM', 'DEALER', 'REGION', 'BRANCH'][detail + 1] AS rollup_level,
    if(detail >= 1, dealer_code, NULL) AS dealer_code,
    if(detail >= 2, region_code, NULL) AS region_code,
    if(detail >= 3, branch_code, NULL) AS branch_code,
    count(*) AS trade_count, count(DISTINCT client_id) AS client_count,
    count(*) - count(wire_number) AS direct_count,
    coalesce(round(sum(gross_amount::DECIMAL(28, 6)), 2)::DOUBLE, 0) AS gross_total,
    coalesce(round(sum(commission::DECIMAL(28, 6)), 2)::DOUBLE, 0) AS commission_total
FROM trades_of_year
JOIN (SELECT *, unnest([0, 1, 2, 3]) AS detail FROM clean_branches) USING (branch_id)
GROUP BY ALL
