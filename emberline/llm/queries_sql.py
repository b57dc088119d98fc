"""Unoptimised DuckDB SQL reference implementations for three of the corpus queries."""

EXACT_DEDUP = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER copies AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER copies = 1 AS kept, sha256(content) AS text_sha256
FROM compared
WINDOW copies AS (PARTITION BY content ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

SUBSTRING_DEDUP = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc, word, place, count(content) OVER (PARTITION BY content) > 1 AS repeats FROM windows
), kept AS (
    SELECT doc, word, place FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW)
), joined AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN joined USING (doc)
"""

SOURCE_SIZES = r"""
SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
       CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM documents
"""
