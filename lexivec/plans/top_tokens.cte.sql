-- Each shard's 50 most frequent words, ties by word.
-- include: vocab_by_shard
SELECT shard, rank::INTEGER AS rank, word, freq
FROM (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY freq DESC, word) AS rank FROM vocab_by_shard)
WHERE rank <= 50
