-- include: chunk_terms
SELECT doc_id, chunk_id, terms FROM chunk_terms
