"""DuckDB SQL for the corpus query columns that do not depend on a trained model."""

# Bitwise CRC-32 of `doc_id` cast to a string; 3988292384 is the reflected CRC-32 polynomial.
_ID_CHECKSUM = """xor(4294967295, list_reduce(
    list_transform(string_split(doc_id::VARCHAR, ''), lambda digit: ascii(digit)::BIGINT),
    lambda crc, byte: list_reduce(
        range(8), lambda x, bit: xor(x >> 1, (x & 1) * 3988292384), xor(crc, byte)),
    4294967295))"""

UNIGRAM_SCORES = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS row, doc_id,
           coalesce({_ID_CHECKSUM} % 10 = 0, true) AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS MATERIALIZED (
    SELECT row, doc_id, held_out,
           unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM docs
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row, doc_id, held_out, n
"""

TEXT_MEASURES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT row, count(*) - count(DISTINCT line) AS duplicates
    FROM (SELECT row, unnest(string_split(whole, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY row
), placed AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT row, place, list(word) OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed
), repeated AS (
    SELECT row, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY row, five) > 1
), covered AS (
    SELECT row, count(DISTINCT place + step) AS repeats
    FROM repeated, range(5) AS steps(step) GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       coalesce(duplicates, 0) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN lines USING (row) LEFT JOIN covered USING (row)
"""
