-- uses: trades_of_year, clean_investors, clean_reps, clean_branches, usable_grants
SELECT b.branch_code, r.rep_code, count(*) AS trade_count, max(t.trade_date) AS last_trade_date
FROM trades_of_year t
JOIN clean_branches b ON b.branch_id = t.branch_id
JOIN clean_investors i ON i.client_id = t.client_id
JOIN clean_reps r ON r.rep_code = i.rep_code
WHERE NOT EXISTS (FROM usable_grants g WHERE g.branch_id = b.branch_id AND coalesce(g.rep_id, 0) IN (0, r.rep_id))
GROUP BY ALL
