SELECT
    trade_id, min(trade_id) OVER booking AS original_trade_id, count(*) OVER booking AS copies,
    order_id, plan_id, trade_date, gross_amount
FROM trades
WHERE plan_id IS NOT NULL AND variant_id IS NOT NULL AND trade_code IS NOT NULL AND trade_date IS NOT NULL
    AND gross_amount IS NOT NULL
WINDOW booking AS (PARTITION BY plan_id, variant_id, trade_code, trade_date, gross_amount, order_id)
QUALIFY trade_id <> original_trade_id
