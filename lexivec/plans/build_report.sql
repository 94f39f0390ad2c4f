-- Neighbour rows: five per top token, fewer when the shard has fewer other tokens; similarity and
-- analogy rows: probes whose words all have a vector (are in the vocabulary) of the shard.
-- include: top_tokens
SELECT d.shard, d.n_docs, d.n_chunks, d.max_chunks_per_doc,
       coalesce(v.n_vocab, 0) AS n_vocab, coalesce(nb.n_neighbors, 0)::BIGINT AS n_neighbors,
       coalesce(s.n_similarities, 0) AS n_similarities, coalesce(a.n_analogies, 0) AS n_analogies
FROM (SELECT shard, count(*) AS n_docs, sum(n)::BIGINT AS n_chunks, max(n) AS max_chunks_per_doc
      FROM (SELECT shard, doc_id, count(*) AS n FROM chunks GROUP BY shard, doc_id) GROUP BY shard) d
LEFT JOIN (SELECT shard, count(*) AS n_vocab FROM vocab_by_shard GROUP BY shard) v USING (shard)
LEFT JOIN (SELECT t.shard, sum(least(5, v.n - 1)) AS n_neighbors
           FROM top_tokens t JOIN (SELECT shard, count(*) AS n FROM vocab_by_shard GROUP BY shard) v USING (shard)
           GROUP BY t.shard) nb USING (shard)
LEFT JOIN (SELECT w1.shard, count(*) AS n_similarities
           FROM word_pairs p JOIN vocab_by_shard w1 ON w1.word = p.word1
           JOIN vocab_by_shard w2 ON w2.word = p.word2 AND w2.shard = w1.shard GROUP BY w1.shard) s USING (shard)
LEFT JOIN (SELECT wa.shard, count(*) AS n_analogies
           FROM word_triplets t JOIN vocab_by_shard wa ON wa.word = t.a
           JOIN vocab_by_shard wb ON wb.word = t.b AND wb.shard = wa.shard
           JOIN vocab_by_shard wc ON wc.word = t.c AND wc.shard = wa.shard GROUP BY wa.shard) a USING (shard)
