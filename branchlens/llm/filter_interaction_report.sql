WITH texts AS (
    SELECT
        doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT
        part, quality = 1 AS good, toxic = 1 AS toxic,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts
    LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT
        *, filter_order[step] AS letter, len(regexp_extract(filter_order, '^[^_' || failed || ']*')) + 1 AS removed_at
    FROM (SELECT part, good, toxic, failed, count(*) AS n FROM judged GROUP BY ALL), steps
)
SELECT
    part, filter_order, step,
    sum(if(removed_at > step, n, 0))::BIGINT AS kept,
    sum(if(removed_at = step, n, 0))::BIGINT AS removed,
    sum(if(removed_at < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
    sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
    sum(if(removed_at = step AND good, n, 0))::BIGINT AS good_lost,
    sum(if(removed_at = step AND toxic, n, 0))::BIGINT AS toxic_lost,
    sum(sum(if(removed_at = step, n, 0))) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step, letter
