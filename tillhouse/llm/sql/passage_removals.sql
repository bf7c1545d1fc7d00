-- uses: numbered_words
WITH windows AS (
    SELECT doc_id, number AS start,
           string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
           ) AS passage
    FROM numbered_words
    QUALIFY number + 12 <= n_words
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id
), covered AS (
    SELECT doc_id, unnest(range(start, start + 13)) AS number FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY number) AS kept_text
    FROM numbered_words ANTI JOIN covered USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM document_words LEFT JOIN kept USING (doc_id)
