-- uses: described_trades, branch_scope
SELECT
    trade_id, group_code, t.branch_code, order_id, client_id, plan_id, rep_id, rep_code, trade_code, trade_date,
    gross_amount, channel, trade_watch, plan_code, risk_code, age, horizon_code,
    coalesce(plan_setup >= TIMESTAMP '2026-01-01' AND plan_setup < TIMESTAMP '2026-10-01', FALSE) AS new_plan,
    entry_date AS basis_date
FROM described_trades t
JOIN branch_scope USING (branch_id)
WHERE group_code IS NOT NULL AND NOT advisor_owned AND fund_type <> 'CMA'
    AND entry_date >= TIMESTAMP '2026-01-01' AND entry_date < TIMESTAMP '2026-10-01'
    AND (new_plan OR trade_code IN (
        2111, 2211, 2260, 4511, 4611, 4711, 4910, 4911, 6511, 6611, 7111, 7211, 7312, 7313, 7314, 7315
    ))
