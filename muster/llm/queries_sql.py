"""DuckDB reference implementations of the named text queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
), grouped AS (
    SELECT doc_id, content,
           first_value(doc_id) OVER (
               PARTITION BY content ORDER BY code_points DESC, doc_id
           ) AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size
    FROM contents
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM grouped
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_LEAKS = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item, {_WORDS} AS words FROM benchmark),
sized AS (SELECT *, least(len(words), 10) AS width FROM items WHERE len(words) > 0),
windows AS (
    SELECT item, width, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM sized)
), phrases AS (
    SELECT doc_id, place, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM (
        SELECT doc_id, words, width, unnest(range(1, len(words) - width + 2)) AS place
        FROM docs, (SELECT DISTINCT width FROM sized)
    )
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (
        SELECT doc_id, item, unnest(range(place, place + width)) AS word
        FROM phrases JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
