-- uses: standing_orders
SELECT *, tier2_user_id IS NOT NULL AS truth FROM standing_orders WHERE order_entry_date >= TIMESTAMP '2026-07-01'
