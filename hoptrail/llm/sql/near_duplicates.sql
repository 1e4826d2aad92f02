WITH RECURSIVE split AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT *, concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS shingle
        FROM placed
        WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    )
    WHERE place <= greatest(n_words - 2, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles AS x JOIN shingles AS y USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS x ON x.doc_id = a
    JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n_shingles + y.n_shingles - shared)
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM split
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
