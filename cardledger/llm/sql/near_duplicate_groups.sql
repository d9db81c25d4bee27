WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS a,
        unnest(words[2:]) AS b, unnest(words[3:]) AS c, unnest(words[4:]) AS d, unnest(words[5:]) AS e
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', a, b, c, d, e) AS shingle
    FROM windows
    WHERE place = 1 OR e IS NOT NULL
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT one.doc_id AS here, other.doc_id AS there
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY here, there, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links ON other = here
)
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
