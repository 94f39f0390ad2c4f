-- include: vocab_by_shard
SELECT shard, word, freq FROM vocab_by_shard
