-- include: chunks
SELECT shard, doc_id, chunk_id, text, vec FROM chunks
