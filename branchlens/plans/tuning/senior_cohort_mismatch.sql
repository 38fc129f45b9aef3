-- uses: audited_clients, trades_of_year
SELECT
    k.client_id, k.birth_date, c.age AS calendar_age, k.age AS exact_age,
    if(c.age >= 70, 'TRADES', 'KYC') AS senior_in,
    (SELECT count(*) FROM trades_of_year t WHERE t.client_id = k.client_id) AS trade_count,
    (
        SELECT count(DISTINCT event_id)
        FROM audit_log a
        WHERE a.client_id = k.client_id AND changed_at >= TIMESTAMP '2026-01-01' AND changed_at < TIMESTAMP '2026-10-01'
    ) AS event_count
FROM audited_clients k
JOIN client_kyc_profile c ON c.client_id = k.client_id
WHERE (c.age >= 70) <> (k.age >= 70)
