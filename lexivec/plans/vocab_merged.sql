-- include: vocab_by_shard
SELECT word, freq, (row_number() OVER (ORDER BY freq DESC, word))::INTEGER AS rank
FROM (SELECT word, sum(freq)::BIGINT AS freq FROM vocab_by_shard GROUP BY word)
