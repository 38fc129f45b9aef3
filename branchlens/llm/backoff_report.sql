WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), ngrams AS (
    SELECT *, lag(word, 1) OVER reading AS before_1, lag(word, 2) OVER reading AS before_2
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT
        doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS n1,
        count(before_1) OVER (PARTITION BY word, before_1)
            - count(before_1) OVER (PARTITION BY word, before_1, doc_id) AS n2,
        count(before_2) OVER (PARTITION BY word, before_1, before_2)
            - count(before_2) OVER (PARTITION BY word, before_1, before_2, doc_id) AS n3
    FROM ngrams
), scored AS (
    SELECT
        doc_id, n1 = 0 AS unknown,
        CASE
            WHEN n3 > 0 THEN n3 / lag(n2) OVER reading
            WHEN n2 > 0 THEN n2 / lag(n1) OVER reading
            ELSE greatest(n1, 1) / greatest(n0, 1)
        END AS share,
        least(place, 3) - sign(n1) - sign(n2) - sign(n3) AS backoffs
    FROM elsewhere
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id, count(share) AS n_words, count(*) FILTER (unknown) AS n_unknown,
    coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    coalesce(sum(log10(share) + backoffs * log10(0.4)), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents
LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
