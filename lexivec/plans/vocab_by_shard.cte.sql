-- Occurrences of each word per shard.
-- include: chunk_tokens
SELECT shard, word, count(*) AS freq
FROM (SELECT shard, unnest(tokens) AS word FROM chunk_tokens)
GROUP BY shard, word
