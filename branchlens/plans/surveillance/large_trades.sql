-- uses: clean_investors, clean_code_labels
SELECT
    trade_id, t.branch_id, client_id, plan_id, trade_date, trade_code, mnemonic, gross_amount,
    trim(i.jurisdiction, ' ') AS jurisdiction
FROM trades t
JOIN clean_investors i USING (client_id)
JOIN clean_code_labels ON code_set = 'TRADE' AND code = trade_code::VARCHAR
WHERE trade_date >= TIMESTAMP '2025-10-01' AND trade_date < TIMESTAMP '2026-10-01' AND gross_amount >= 25000
    AND mnemonic IN ('PUR', 'PURR', 'RED', 'REDR') AND trim(i.jurisdiction, ' ') NOT IN ('PQ', 'QC')
