-- uses: numbered_words
-- Every pair of documents that share an n-gram is compared.
WITH RECURSIVE ngrams AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS ngram
    FROM numbered_words
    QUALIFY number = 1 OR number + 4 <= n_words
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM ngrams
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.ngram = b.ngram AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS other FROM document_words
    UNION
    SELECT links.doc_id, reach.other FROM links JOIN reach ON links.other = reach.doc_id
)
SELECT doc_id, min(other) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links,
       min(other) = doc_id AS kept
FROM reach
GROUP BY doc_id
