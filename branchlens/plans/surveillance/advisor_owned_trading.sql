-- uses: clean_investors, clean_reps, trades_of_year
WITH owned AS (
    SELECT
        client_id, min(r.rep_id) AS owner_rep_id, count(*) AS matching_reps,
        coalesce(bool_or(r.rep_code = i.rep_code), FALSE) AS self_serviced
    FROM clean_investors i
    JOIN clean_reps r ON r.tax_id = i.tax_id AND r.tax_id <> ''
    GROUP BY client_id
)
SELECT
    owned.*, count(trade_id) AS trade_count,
    coalesce(round(sum(gross_amount::DECIMAL(28, 6)), 2)::DOUBLE, 0) AS gross_total
FROM owned
LEFT JOIN trades_of_year USING (client_id)
GROUP BY ALL
