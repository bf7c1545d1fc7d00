-- uses: numbered_words
WITH lines AS (
    SELECT doc_id, source, md5(text) AS content, line,
           regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'),
                              '[^\x20\x09-\x0D]+') AS normal
    FROM (SELECT *, unnest(string_split(text, chr(10))) AS line FROM document_words)
    WHERE len(normal) > 0
), hosts AS (
    SELECT source, count(DISTINCT content) AS documents FROM lines GROUP BY source
), counted AS (
    SELECT doc_id, line, len(normal) AS n_words, documents,
           count(DISTINCT content) OVER (PARTITION BY lines.source, normal) AS holders
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
), by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeated,
           count(*) FILTER (holders > 5 AND holders > 0.01 * documents) AS removed,
           sum(n_words) FILTER (holders > 5 AND holders > 0.01 * documents) AS removed_words
    FROM counted
    GROUP BY doc_id
), repeats AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, number AS start,
               word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS three
        FROM numbered_words
        WINDOW along AS (PARTITION BY doc_id ORDER BY number)
    )
    QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1
), by_windows AS (
    SELECT doc_id, count(DISTINCT word) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS word FROM repeats)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(repeated, 0) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(removed_words, 0) <= n_words AS kept,
       coalesce(removed, 0) AS n_removed_lines,
       coalesce(removed_words, 0)::BIGINT AS n_removed_words
FROM document_words LEFT JOIN by_lines USING (doc_id) LEFT JOIN by_windows USING (doc_id)
