-- include: chunk_tokens
SELECT doc_id, chunk_id, tokens FROM chunk_tokens
