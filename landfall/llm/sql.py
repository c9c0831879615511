"""DuckDB equivalents of the ``queries`` that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, row_number() OVER () AS number, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, row_number() OVER (), doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT is_item, number, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY is_item, number ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) run
    FROM (SELECT is_item, number, id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS first
          FROM split)
), windows AS (
    SELECT id AS item_id, len(run) AS width, array_to_string(run, ' ') AS phrase
    FROM ahead WHERE is_item AND len(run) = least(size, 10)
), passages AS (
    SELECT number, width, first, array_to_string(run[1:width], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT number, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT number, item_id, unnest(range(first, first + width)) AS word
          FROM passages JOIN windows USING (width, phrase))
    GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (number) WHERE NOT is_item
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), marked AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS is_revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, original, NULL) AS refers_to
FROM marked
"""

# The language_model_scores columns that do not depend on the neural model. Requires a crc32 UDF registered in DuckDB.
UNIGRAM_BASELINE = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, crc32(doc_id::VARCHAR) % 5 IS NOT DISTINCT FROM 1 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT number, doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS times FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(times), 0)::BIGINT AS train_tokens, count(*) AS different FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(times) AS n_known, train_tokens,
       sum(log10((coalesce(times, 0) + 0.5) / (train_tokens + 0.5 * (different + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY number, doc_id, held_out, train_tokens
"""
