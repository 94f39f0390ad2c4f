-- Search terms of every chunk (Unicode words of the lower-cased text).
-- include: chunks
SELECT shard, doc_id, chunk_id,
       regexp_extract_all(lower(text), '(?:\p{L}+(?:[.:''’]\p{L}+)*|\p{Nd}+(?:[.,;''’]\p{Nd}+)*|[\p{M}_]+)+') AS terms
FROM chunks
