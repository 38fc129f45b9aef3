-- uses: client_links, client_kyc_profile
WITH RECURSIVE reach (client_id, hops, nearest_client_id) USING KEY (client_id) AS (
    SELECT client_id, 0, client_id FROM client_kyc_profile WHERE advisor_owned
    UNION ALL
    SELECT l.other_id, min(r.hops) + 1, min(r.nearest_client_id)
    FROM reach r
    JOIN client_links l ON l.client_id = r.client_id
    LEFT JOIN recurring.reach seen ON seen.client_id = l.other_id
    WHERE seen.client_id IS NULL
    GROUP BY l.other_id
)
SELECT * FROM reach
