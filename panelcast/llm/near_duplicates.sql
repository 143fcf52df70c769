WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
    min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reachable
GROUP BY doc_id
