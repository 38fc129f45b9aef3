-- uses: rule_matches, approved_trades, eligible_population
SELECT
    r.rule_id::INT AS rule_id, ['SUPERVISION', 'DIRECT', 'SENIOR', 'NEW_ACCOUNT'][r.rule_id // 100] AS sample_type,
    if(
        r.rule_id = 401,
        count(e.trade_id),
        (SELECT count(*) FROM rule_matches m JOIN approved_trades USING (trade_id) WHERE m.rule_id = r.rule_id)
    ) AS matched_count,
    count(e.trade_id) AS best_count, count(*) FILTER (e.selected) AS selected_count
FROM unnest(range(101, 108) || range(201, 204) || range(301, 307) || [401]) r (rule_id)
LEFT JOIN eligible_population e ON e.rule_id = r.rule_id
GROUP BY r.rule_id
