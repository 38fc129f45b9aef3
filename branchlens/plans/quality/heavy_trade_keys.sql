SELECT key_column, key_value, count(*) AS trade_count, count(*) / (SELECT count(*) FROM trades) AS trade_share
FROM (
    UNPIVOT (SELECT client_id, plan_id, order_id, branch_id FROM trades)
    ON COLUMNS(*) INTO NAME key_column VALUE key_value
)
GROUP BY key_column, key_value
HAVING trade_share > 0.01
