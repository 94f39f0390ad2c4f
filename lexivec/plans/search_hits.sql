-- include: bm25_hits
SELECT h.query_id, h.rank, h.doc_id, h.chunk_id, h.score, c.text, substr(c.text, 1, 200) || '...' AS snippet
FROM bm25_hits h JOIN chunks c USING (doc_id, chunk_id)
