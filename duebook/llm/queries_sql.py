"""Unoptimized DuckDB SQL reference implementations of some of the jobs in ``queries``."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)
"""

NEAR_DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[place:place + 4], ' ')
                   FOR place IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents) WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id, size
"""

# Covers only the columns of ``language_model_scores`` that do not depend on the Bloom filter.
BASELINE_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' ')) AS token
    FROM (SELECT *, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out FROM documents)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE)
                 / (SELECT coalesce(sum(c), 0) + 0.1::DOUBLE * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""
