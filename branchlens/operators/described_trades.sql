-- uses: clean_branches, clean_investors, clean_reps, clean_fund_variants, client_kyc_profile, plan_kyc_profile
-- Priced trades whose branch, client, rep, plan, fund type and codes are all known.
SELECT
    t.*, c.* EXCLUDE (client_id), p.* EXCLUDE (plan_id),
    b.branch_code, b.branch_name, b.branch_status, b.manager_name AS branch_manager,
    b.dealer_code AS branch_dealer_code,
    r.rep_id, r.rep_code, r.first_name || ' ' || r.last_name AS rep_name, r.trade_watch,
    if(t.wire_number IS NULL, 'D', 'W') AS channel,
    v.fund_code, v.fund_name, v.fund_type, v.load_type,
    if(asset.code IS NULL, NULL, coalesce(asset.label, '')) AS fund_category,
    if(risk.code IS NULL, NULL, v.risk_code) AS risk_code, risk.label AS risk_label, kind.label AS trade_label
FROM trades t
JOIN clean_branches b ON b.branch_id = t.branch_id
JOIN clean_investors i ON i.client_id = t.client_id
JOIN client_kyc_profile c ON c.client_id = t.client_id
JOIN clean_reps r ON r.rep_code = i.rep_code
JOIN plan_kyc_profile p ON p.plan_id = t.plan_id
JOIN clean_fund_variants v ON v.variant_id = t.variant_id
JOIN clean_code_labels kind ON kind.code_set = 'TRADE' AND kind.code = t.trade_code::VARCHAR
LEFT JOIN clean_code_labels risk ON risk.code_set = 'RISK' AND risk.code = v.risk_code::VARCHAR
LEFT JOIN clean_code_labels asset ON asset.code_set = 'ASSET' AND asset.code = v.asset_class::VARCHAR
WHERE t.net_amount IS NOT NULL
    AND v.fund_type IS NOT NULL
    AND p.plan_code IN (SELECT code FROM clean_code_labels WHERE code_set = 'PLAN')
