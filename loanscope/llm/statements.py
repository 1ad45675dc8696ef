"""DuckDB reference queries that compute the expected results of some corpus jobs from the same tables."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_WORDS_SQL} AS words FROM (SELECT doc_id, {_LOWER_CASE_SQL} AS text FROM documents)),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[first : first + 3], ' ') AS shingle
    FROM worded, unnest(range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)) AS starts(first)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

UNIGRAM_BASE_SCORES = f"""
WITH
tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' ')) AS token
    FROM (SELECT doc_id, held_out, {_LOWER_CASE_SQL} AS text FROM documents)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (SELECT sum(c) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
