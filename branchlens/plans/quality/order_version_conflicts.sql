-- uses: standing_orders
SELECT
    s.order_id, if(s.archived, 'ARCHIVE', 'SNAPSHOT') AS standing_source, s.snapshot_id AS standing_snapshot_id,
    s.order_entry_date AS standing_entry_date, if(p.archived, 'ARCHIVE', 'SNAPSHOT') AS period_source,
    p.snapshot_id AS period_snapshot_id, p.order_entry_date AS period_entry_date
FROM standing_orders s
JOIN order_reviews p ON p.order_id = s.order_id
WHERE p.order_entry_date >= TIMESTAMP '2026-01-01' AND p.order_entry_date < TIMESTAMP '2026-10-01'
    AND (s.order_entry_date >= TIMESTAMP '2026-01-01' AND s.order_entry_date < TIMESTAMP '2026-10-01') IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY s.order_id ORDER BY p.archived DESC, p.snapshot_id DESC, p.order_entry_date DESC
) = 1
