SELECT * FROM trades WHERE trade_date >= TIMESTAMP '2026-01-01' AND trade_date < TIMESTAMP '2026-10-01'
