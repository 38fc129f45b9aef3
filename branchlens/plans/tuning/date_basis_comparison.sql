WITH dated AS (
    SELECT
        branch_id, unnest(['TRADE', 'SETTLEMENT', 'ENTRY']) AS date_basis,
        unnest([trade_date, settlement_date, entry_date]) AS basis_date, trade_date
    FROM trades
    WHERE branch_id IS NOT NULL AND net_amount IS NOT NULL
), placed AS (
    SELECT
        *,
        coalesce(basis_date >= TIMESTAMP '2026-01-01' AND basis_date < TIMESTAMP '2026-10-01', FALSE) AS by_basis,
        coalesce(trade_date >= TIMESTAMP '2026-01-01' AND trade_date < TIMESTAMP '2026-10-01', FALSE) AS by_trade
    FROM dated
)
SELECT
    branch_id, date_basis, count(*) FILTER (by_basis) AS trade_count,
    count(*) FILTER (by_basis > by_trade) AS gained, count(*) FILTER (by_basis < by_trade) AS lost
FROM placed
GROUP BY ALL
