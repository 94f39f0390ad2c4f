-- Full hit texts of each distinct question joined in rank order; empty without hits.
-- include: bm25_hits
SELECT q.query_id,
       count(h.rank)::INTEGER AS n_hits,
       coalesce(string_agg(c.text, chr(10) || '---' || chr(10) ORDER BY h.rank), '') AS context
FROM (SELECT DISTINCT query_id FROM questions) q
LEFT JOIN bm25_hits h ON h.query_id = q.query_id
LEFT JOIN chunks c ON c.doc_id = h.doc_id AND c.chunk_id = h.chunk_id
GROUP BY q.query_id
