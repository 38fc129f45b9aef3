WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), held AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingle
    FROM split
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM held
), links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized a
    JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT r.doc_id, l.partner FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT
    doc_id,
    (SELECT count(*) FROM held h WHERE h.doc_id = r.doc_id) AS n_shingles,
    min(other) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
FROM reached r
GROUP BY doc_id
