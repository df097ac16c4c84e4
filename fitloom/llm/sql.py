"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TERM_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

REPEATED_WORDS_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS width FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (
    SELECT *, width = 20 AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeated FROM windows
),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_TERM_PATTERN}) AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_TERM_PATTERN}) AS words FROM benchmark),
windows AS (
    SELECT item, words[place : place + 9] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS place FROM items WHERE len(words) > 0)
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(phrase))) AS hit
    FROM ahead JOIN windows ON word = phrase[1] AND run[1 : len(phrase)] = phrase
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents),
words AS (SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along) AS shingle
    FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(size - 2, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT ours.doc_id AS a, theirs.doc_id AS b, count(*) AS shared
    FROM shingles ours JOIN shingles theirs USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes ours ON a = ours.doc_id JOIN sizes theirs ON b = theirs.doc_id
    WHERE 100 * shared >= 85 * (ours.size + theirs.size - shared)
),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""
