-- uses: trade_sample, kyc_change_sample, trades_of_year, standing_orders
WITH picked AS (
    SELECT client_id, 'TRADE' AS item_type, trade_id AS item_id FROM trade_sample
    UNION
    SELECT client_id, 'REVIEW', order_id FROM trade_sample
    UNION
    SELECT client_id, 'CHANGE', event_id FROM kyc_change_sample
), items AS (
    SELECT client_id, 'TRADE' AS item_type, trade_id AS item_id, trade_date AS item_time, gross_amount AS amount
    FROM trades_of_year
    UNION
    SELECT client_id, 'REVIEW', order_id, tier1_date, order_amount
    FROM trades_of_year
    JOIN standing_orders USING (order_id)
    WHERE tier1_date IS NOT NULL
    UNION
    SELECT client_id, 'CHANGE', event_id, min(changed_at), NULL
    FROM audit_log
    WHERE changed_at >= TIMESTAMP '2026-01-01' AND changed_at < TIMESTAMP '2026-10-01'
    GROUP BY client_id, event_id
)
SELECT
    client_id, item_type, item_id, item_time,
    row_number() OVER (PARTITION BY client_id ORDER BY item_time, item_type, item_id) AS item_sequence,
    amount, picked.item_id IS NOT NULL AS selected
FROM items
LEFT JOIN picked USING (client_id, item_type, item_id)
WHERE client_id IN (SELECT client_id FROM picked)
