-- uses: trades_of_year, clean_investors, clean_reps
SELECT
    rep_code, count(*) AS trade_count,
    count(*) FILTER (wire_number IS NULL) / trade_count AS direct_share,
    count(*) FILTER (trade_code IN (7111, 7211, 7312, 7313, 7314, 7315)) / trade_count AS redemption_share,
    count(*) FILTER (trade_code IN (2260, 4511, 4611, 6511, 6611)) / trade_count AS switch_share,
    count(*) FILTER (gross_amount >= 10000) / trade_count AS large_share
FROM trades_of_year
JOIN clean_investors USING (client_id)
JOIN clean_reps USING (rep_code)
GROUP BY rep_code
HAVING trade_count >= 10
