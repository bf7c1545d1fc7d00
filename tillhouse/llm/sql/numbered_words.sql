-- uses: document_words
SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
       unnest(range(1, len(words) + 1)) AS number
FROM document_words
