-- include: postings
SELECT t.shard, t.term, t.df, s.n_chunks, s.total_len
FROM (SELECT shard, term, count(*) AS df FROM postings GROUP BY shard, term) t
JOIN (SELECT shard, count(*) AS n_chunks, sum(dl) AS total_len
      FROM (SELECT DISTINCT shard, doc_id, chunk_id, dl FROM postings) GROUP BY shard) s
  ON s.shard = t.shard
