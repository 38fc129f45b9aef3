SELECT *, balance_date < max(balance_date) OVER () AS stale
FROM plan_balances
QUALIFY row_number() OVER (
    PARTITION BY plan_id
    ORDER BY balance_date DESC, market_value DESC NULLS LAST, book_value DESC NULLS LAST,
        branch_id DESC NULLS LAST, rep_id DESC NULLS LAST, client_id DESC NULLS LAST
) = 1
