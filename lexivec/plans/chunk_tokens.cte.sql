-- Statistics tokens of every chunk: lower-cased ASCII letter/digit runs of 2 to 25 characters.
-- include: chunks
SELECT shard, doc_id, chunk_id, vec,
       list_filter(regexp_extract_all(lower(text), '[a-z0-9]+'), lambda t: length(t) BETWEEN 2 AND 25) AS tokens
FROM chunks
