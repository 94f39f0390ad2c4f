-- include: rag_context
SELECT query_id, n_hits, context FROM rag_context
