-- Each document with its words. The statements that build on this take ids to be unique.
SELECT doc_id, source, coalesce(text, '') AS text,
       regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
FROM documents
