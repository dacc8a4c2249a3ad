"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
stored AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM stored
"""

CHOSEN_PATH_DUPLICATES_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)),
reached AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH items AS (SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM benchmark),
shingles AS (
    SELECT DISTINCT item_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM items WHERE len(words) > 0),
plain AS MATERIALIZED (
    SELECT doc_id, regexp_replace(' ' || lower(text) || ' ', '[^\p{L}\p{M}\p{N}]+', ' ', 'g') AS text FROM documents),
matches AS (
    SELECT doc_id, item_id, avg(contains(text, ' ' || shingle || ' ')::INTEGER) AS containment
    FROM plain, shingles GROUP BY ALL HAVING containment >= 0.8),
found AS (
    SELECT doc_id, list(item_id ORDER BY containment DESC, item_id DESC) AS item_ids, max(containment) AS best
    FROM matches GROUP BY doc_id)
SELECT doc_id, best IS NOT NULL AS contaminated, coalesce(item_ids, []) AS item_ids, coalesce(best, 0) AS containment
FROM documents LEFT JOIN found USING (doc_id)
"""
