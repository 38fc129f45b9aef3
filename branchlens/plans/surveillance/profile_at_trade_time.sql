-- uses: trades_of_year, plan_kyc_profile
SELECT
    t.trade_id, t.plan_id, t.trade_date, v.profile_updated, v.horizon_code,
    (t.trade_date::DATE - v.profile_updated::DATE)::INT AS profile_age_days,
    p.horizon_code AS newest_horizon_code, v.horizon_code IS DISTINCT FROM p.horizon_code AS horizon_differs
FROM trades_of_year t
JOIN plan_kyc_profile p ON p.plan_id = t.plan_id
LEFT JOIN (SELECT plan_id, unnest(profile_versions, recursive := TRUE) FROM plans) v
    ON v.plan_id = t.plan_id AND v.profile_updated <= t.trade_date
QUALIFY row_number() OVER (
    PARTITION BY t.trade_id ORDER BY v.profile_updated DESC, v.horizon_code DESC NULLS LAST
) = 1
