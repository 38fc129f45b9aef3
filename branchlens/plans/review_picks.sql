-- uses: review_queues
SELECT
    *,
    CASE
        WHEN rule_id = 101 THEN 'The rep''s trading is being watched'
        WHEN rule_id = 102 THEN 'The plan invests borrowed money'
        WHEN rule_id = if(policy = 'flat', 106, 103) THEN 'Bought a higher-risk fund for 2,500 or more'
        WHEN rule_id = if(policy = 'flat', 105, 104) THEN 'Bought a medium-risk fund for 5,000 or more'
        WHEN rule_id = if(policy = 'flat', 104, 105) THEN 'Bought for 10,000 or more'
        WHEN rule_id = if(policy = 'flat', 103, 107) THEN 'Redeemed 10,000 or more'
        WHEN rule_id = 106 THEN 'Switched in 10,000 or more'
        WHEN sample_type = 'DIRECT'
            THEN ['Bought', 'Redeemed', 'Switched'][rule_rank] || ' directly, without a wire order'
        WHEN sample_type = 'SENIOR'
            THEN 'A senior ' || ['bought', 'redeemed', 'switched'][(rule_rank - 1) % 3 + 1]
                || if(policy = 'current' AND rule_rank <= 3, ' in a plan with the longest horizon', '')
        ELSE 'First trade of a plan opened in the period'
    END AS selection_rule
FROM review_queues
WHERE selected
