"""DuckDB reference queries for the corpus jobs that can be expressed in plain SQL. Not designed to scale.

Tests compare job output against these queries; the jobs themselves never run them.
"""

NEAR_DEDUP_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[place:place + 1], ' ') FOR place IN range(1, greatest(len(words), 2))]) AS pair
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(pair) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (pair) GROUP BY ALL
), links AS (
    SELECT common.doc_id, other_id
    FROM common JOIN sizes AS one ON one.doc_id = common.doc_id JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

SUFFIX_DEDUP_SQL = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents
), places AS (
    SELECT doc_id, place, data[place:place] AS byte, data[place:place + 199] AS ahead
    FROM (SELECT doc_id, data, unnest(range(1, octet_length(data) + 1)) AS place FROM texts)
), starts AS (
    SELECT doc_id, place, byte, octet_length(ahead) = 200 AND count(*) OVER (PARTITION BY ahead) > 1 AS starts_repeat
    FROM places
), marked AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed FROM starts
), spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM marked
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN spans USING (doc_id) GROUP BY doc_id
"""
