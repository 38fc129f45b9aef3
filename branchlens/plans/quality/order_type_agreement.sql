-- uses: standing_orders, trades_of_year, clean_code_labels
WITH pairs AS (
    SELECT
        if(o.order_type <> '', o.order_type, 'UNKNOWN') AS order_type,
        if(l.mnemonic <> '', l.mnemonic, 'UNKNOWN') AS mnemonic,
        count(*) AS trade_count, count(DISTINCT t.order_id) AS order_count
    FROM trades_of_year t
    JOIN standing_orders o ON o.order_id = t.order_id
    LEFT JOIN clean_code_labels l ON l.code_set = 'TRADE' AND l.code = t.trade_code::VARCHAR
    GROUP BY ALL
)
SELECT *, trade_count / sum(trade_count) OVER (PARTITION BY order_type) AS type_share
FROM pairs
