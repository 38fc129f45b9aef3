-- uses: client_links
WITH RECURSIVE reach (client_id, reached_id) AS (
    SELECT client_id, client_id FROM investors
    UNION
    SELECT r.client_id, l.other_id FROM reach r JOIN client_links l ON l.client_id = r.reached_id
)
SELECT client_id, min(reached_id) AS link_group_id, count(*) AS group_size
FROM reach
GROUP BY client_id
