"""DuckDB reference SQL for the queries with deterministic results, run over the same input tables."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS other
    FROM pages
), records AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN other END AS refers_to FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM records
"""

QUALITY_VERDICTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, n, place, string_agg(word, ' ') OVER eight AS passage FROM placed
    WINDOW eight AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated AS (
    SELECT row_no, place FROM windows WHERE place + 7 <= n QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(8) steps(step) GROUP BY row_no
), counts AS (
    SELECT doc_id, body, len(lines) AS n_lines, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered.n, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= n_lines AND 100 * n_symbols <= 3 * length(body)
           AND 100 * len(regexp_extract_all(body, '\p{Lu}')) <= 35 * length(body)
           AND 100 * len(regexp_extract_all(body, '[0-9]')) <= 35 * length(body)
           AND word_chars // nullif(n_words, 0) BETWEEN 2 AND 14 AS kept
FROM counts
"""
