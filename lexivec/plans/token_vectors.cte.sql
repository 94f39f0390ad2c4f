-- Per shard and token: the mean of the vectors of the chunks holding it, once per occurrence.
-- include: chunk_tokens
SELECT shard, token, list(v ORDER BY i) AS vec
FROM (
    SELECT shard, token, i, sum(vec[i + 1]::DOUBLE) / count(*) AS v
    FROM (SELECT shard, vec, unnest(tokens) AS token FROM chunk_tokens), range(128) r(i)
    GROUP BY shard, token, i
)
GROUP BY shard, token
