-- include: top_tokens
SELECT shard, rank, word, freq FROM top_tokens
