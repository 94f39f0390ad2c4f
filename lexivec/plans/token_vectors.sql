-- include: token_vectors
SELECT shard, token, vec FROM token_vectors
