-- uses: review_scopes, described_trades
SELECT
    s.run, s.policy, s.period_from, s.period_to, s.threshold_pct, s.group_code, t.*,
    coalesce(t.plan_setup >= s.period_from AND t.plan_setup < s.period_to, FALSE) AS new_plan
FROM described_trades t
JOIN review_scopes s ON s.branch_id = t.branch_id
WHERE t.trade_date >= s.period_from AND t.trade_date < s.period_to
    AND t.fund_type <> 'CMA'
    AND NOT (t.advisor_owned AND s.policy = 'current')
    AND (
        new_plan
        OR t.trade_code IN (2111, 2211, 2260, 4511, 4611, 6511, 6611, 7111, 7211, 7312, 7313, 7314, 7315)
        OR t.trade_code IN (4711, 4910, 4911) AND s.policy <> 'flat'
    )
