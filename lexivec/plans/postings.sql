-- include: postings
SELECT shard, term, doc_id, chunk_id, tf, dl FROM postings
