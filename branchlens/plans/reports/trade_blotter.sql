-- uses: described_trades
SELECT
    branch_code, client_id, client_name, plan_id, plan_type, rep_name, trade_id, variant_id, fund_code, fund_name,
    fund_type, load_type, fund_category, risk_code, risk_label, rep_code, trade_watch, channel, trade_date,
    settlement_date, entry_date, trade_label, gross_amount, net_amount, age, horizon,
    coalesce(birth_date, TIMESTAMP '1900-01-01') AS birth_date, trade_code,
    dealer_commission, deferred_charge, commission, commission_pct,
    if(entry_user_id <> 0, u.user_name, 'Batch User') AS entry_user
FROM described_trades
LEFT JOIN staff_users u ON u.user_id = entry_user_id
WHERE trade_date >= TIMESTAMP '2025-10-01' AND trade_date < TIMESTAMP '2026-10-01'
    AND fund_type <> 'CMA'
    AND trade_code IN (2111, 2211, 2260, 4511, 4611, 6511, 6611, 7111, 7211, 7312, 7313, 7314, 7315)
