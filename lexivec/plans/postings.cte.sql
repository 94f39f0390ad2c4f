-- One row per term of a chunk, with its count and the chunk's term count.
-- include: chunk_terms
SELECT shard, term, doc_id, chunk_id, count(*) AS tf, any_value(dl) AS dl
FROM (SELECT shard, doc_id, chunk_id, len(terms) AS dl, unnest(terms) AS term FROM chunk_terms)
GROUP BY shard, term, doc_id, chunk_id
