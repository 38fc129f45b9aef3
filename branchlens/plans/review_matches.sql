-- uses: review_populations
WITH facts AS (
    SELECT
        *,
        trade_code IN (2111, 2211) AS buy,
        trade_code IN (7111, 7211, 7312, 7313, 7314, 7315) AS sell,
        trade_code IN (4511, 4611, 6511, 6611) OR trade_code = 2260 AND policy <> 'flat' AS swap,
        risk_code IN (35, 40, 45, 50, 100) AS risky,
        threshold_pct / 100 AS factor,
        policy = 'flat' AS flat,
        age >= 70 AND (policy <> 'current' OR horizon_code = 4) AS first_senior,
        age >= 70 AND policy = 'current' AS other_senior
    FROM review_populations
), tested AS (
    SELECT run, trade_id, group_code, unnest([
        (101, 1, NULL, trade_watch = 1),
        (102, 2, NULL, plan_code IN ('18', '41')),
        (103, 3, 1, NOT flat AND buy AND risky AND gross_amount >= 2500 * factor),
        (104, 3, 2, NOT flat AND buy AND risk_code = 30 AND gross_amount >= 5000 * factor),
        (105, 3, 3, NOT flat AND buy AND gross_amount >= 10000 * factor),
        (106, 3, 4, NOT flat AND trade_code IN (4611, 4711, 4910, 4911) AND gross_amount >= 10000 * factor),
        (107, 4, NULL, NOT flat AND sell AND gross_amount >= 10000 * factor),
        (103, 3, NULL, flat AND sell AND gross_amount >= 10000),
        (104, 4, NULL, flat AND buy AND gross_amount >= 10000),
        (105, 5, NULL, flat AND buy AND risk_code = 30 AND gross_amount >= 5000),
        (106, 6, NULL, flat AND buy AND risky AND gross_amount >= 2500),
        (201, 1, NULL, channel = 'D' AND buy),
        (202, 2, NULL, channel = 'D' AND sell),
        (203, 3, NULL, channel = 'D' AND swap),
        (301, 1, NULL, first_senior AND buy),
        (302, 2, NULL, first_senior AND sell),
        (303, 3, NULL, first_senior AND swap),
        (304, 4, NULL, other_senior AND buy),
        (305, 5, NULL, other_senior AND sell),
        (306, 6, NULL, other_senior AND swap)
    ]::STRUCT(rule_id INT, rule_rank INT, rule_subrank INT, met BOOLEAN)[], recursive := TRUE)
    FROM facts
)
SELECT
    run, trade_id, rule_id, group_code, ['SUPERVISION', 'DIRECT', 'SENIOR'][rule_id // 100] AS sample_type,
    rule_rank, rule_subrank
FROM tested
WHERE met
