-- uses: trades_of_year, trade_sample, kyc_change_sample, leveraged_plans
WITH counted AS (
    SELECT
        rep_id, rep_code,
        (SELECT count(*) FROM trades_of_year JOIN clean_investors i USING (client_id) WHERE i.rep_code = r.rep_code)
            AS trade_count,
        (SELECT count(DISTINCT trade_id) FROM trade_sample s WHERE s.rep_code = r.rep_code) AS sampled_trades,
        (SELECT count(DISTINCT event_id) FROM kyc_change_sample s WHERE s.rep_code = r.rep_code) AS sampled_events,
        (SELECT count(DISTINCT plan_id) FROM leveraged_plans s WHERE s.rep_code = r.rep_code) AS listed_plans
    FROM clean_reps r
)
SELECT *, trade_count > 0 AND sampled_trades + sampled_events + listed_plans = 0 AS unreviewed
FROM counted
