"""What two of the queries return, stated plainly in DuckDB's SQL. The tests compare them."""

_LOWERCASE_TEXT_SQL = """translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                            'abcdefghijklmnopqrstuvwxyz')"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(w[i : i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))
    ]) AS shingle
    FROM words WHERE len(w) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n
"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH
texts AS (
    SELECT id, is_item, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
),
items AS (SELECT id, w, least(len(w), 13) AS n FROM texts WHERE is_item AND len(w) > 0),
windows AS (
    SELECT id AS item_id,
           unnest([array_to_string(w[i : i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS run
    FROM items
),
runs AS (
    SELECT id, n, unnest(range(1, len(w) - n + 2)) AS start,
           unnest([array_to_string(w[i : i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS run
    FROM texts JOIN (SELECT DISTINCT n FROM items) ON n <= len(w) WHERE NOT is_item
),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word
          FROM runs JOIN windows USING (run))
    GROUP BY id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(w), false) AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""
