-- uses: standing_orders
SELECT
    order_id, order_amount, count(trade_id) AS trade_count,
    round(sum(gross_amount::DECIMAL(28, 6)), 2)::DOUBLE AS gross_total,
    CASE
        WHEN count(review_id) = 0 THEN 'NO_REVIEW'
        WHEN trade_count = 0 THEN 'NO_TRADES'
        WHEN order_amount - gross_total IS NULL THEN 'NO_AMOUNT'
        WHEN abs(order_amount - gross_total) < 0.005 THEN 'MATCHED'
        ELSE 'DIFFERENT'
    END AS outcome
FROM standing_orders
FULL JOIN trades USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id, order_amount
