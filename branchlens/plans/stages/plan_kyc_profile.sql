-- uses: clean_plans, clean_code_labels
WITH newest AS (
    SELECT plan_id, v.profile_updated, v.horizon_code
    FROM (SELECT plan_id, unnest(profile_versions) AS v FROM plans)
    QUALIFY row_number() OVER (
        PARTITION BY plan_id ORDER BY v.profile_updated DESC NULLS LAST, v.horizon_code DESC NULLS LAST
    ) = 1
), shares AS (
    SELECT plan_id, mix || upper(rtrim(e.code, ' ')) AS slot, e['percent'] AS pct
    FROM (
        SELECT plan_id, 'risk ' AS mix, unnest(risk_mix) AS e FROM plans
        UNION ALL
        SELECT plan_id, 'goal ', unnest(goal_mix) FROM plans
    )
)
SELECT
    plan_id, plan_code, kind.label AS plan_type, plan_status, plan_setup, plan_close, plan_updated,
    administrator, administrator_account, profile_updated, horizon_code, span.label AS horizon,
    max(pct) FILTER (slot = 'risk 10') AS risk_low,
    max(pct) FILTER (slot = 'risk 20') AS risk_low_medium,
    max(pct) FILTER (slot = 'risk 40') AS risk_medium,
    max(pct) FILTER (slot = 'risk 60') AS risk_medium_high,
    max(pct) FILTER (slot = 'risk 80') AS risk_high,
    max(pct) FILTER (slot = 'goal L') AS goal_capital,
    max(pct) FILTER (slot = 'goal I') AS goal_income,
    max(pct) FILTER (slot = 'goal G') AS goal_growth,
    max(pct) FILTER (slot = 'goal M') AS goal_max_growth,
    0 AS goal_long_term,
    max(pct) FILTER (slot = 'goal S') AS goal_speculative,
    0 AS goal_medium
FROM clean_plans
LEFT JOIN newest USING (plan_id)
LEFT JOIN shares USING (plan_id)
LEFT JOIN clean_code_labels kind ON kind.code_set = 'PLAN' AND kind.code = plan_code
LEFT JOIN clean_code_labels span ON span.code_set = 'HORIZON' AND span.code = horizon_code::VARCHAR
GROUP BY ALL
