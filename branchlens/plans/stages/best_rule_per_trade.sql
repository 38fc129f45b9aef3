-- uses: rule_matches
SELECT *
FROM rule_matches
QUALIFY row_number() OVER (PARTITION BY trade_id, sample_type ORDER BY rule_rank, rule_subrank) = 1
