-- Cosine of every shard-mates pair of a probe and a candidate token (probe excluded).
-- include: top_tokens
-- include: token_vectors
SELECT p.shard, p.word AS token, c.token AS neighbor,
       CASE WHEN list_inner_product(pv.vec, pv.vec) = 0 OR list_inner_product(c.vec, c.vec) = 0 THEN 0.0
            ELSE list_inner_product(pv.vec, c.vec) / (sqrt(list_inner_product(pv.vec, pv.vec)) * sqrt(list_inner_product(c.vec, c.vec)))
       END AS similarity
FROM top_tokens p
JOIN token_vectors pv ON pv.shard = p.shard AND pv.token = p.word
JOIN token_vectors c ON c.shard = p.shard AND c.token <> p.word
