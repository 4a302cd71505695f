"""Reference DuckDB queries for the corpus jobs expressible in SQL. Tests compare the results."""

EXACT_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""

# DuckDB has no CRC-32 function, so the query computes it bitwise using the reversed polynomial.
UNIGRAM_SCORES = r"""
WITH folds AS (
    SELECT doc_id, coalesce(text, '') AS text,
           xor(list_reduce(
               flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
                        FOR digit IN string_split(doc_id::VARCHAR, '')]),
               lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
               4294967295
           ), 4294967295) % 5 = 1 AS held_out
    FROM documents
), tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ), ' end')) AS token
    FROM folds
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT tokens FROM totals) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5::DOUBLE)
           / (SELECT tokens + 0.5::DOUBLE * (vocabulary + 1) FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
