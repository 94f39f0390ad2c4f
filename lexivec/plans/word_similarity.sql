-- include: token_vectors
SELECT p.pair_id, v1.shard, p.word1, p.word2,
       CASE WHEN list_inner_product(v1.vec, v1.vec) = 0 OR list_inner_product(v2.vec, v2.vec) = 0 THEN 0.0
            ELSE list_inner_product(v1.vec, v2.vec) / (sqrt(list_inner_product(v1.vec, v1.vec)) * sqrt(list_inner_product(v2.vec, v2.vec)))
       END AS similarity
FROM word_pairs p
JOIN token_vectors v1 ON v1.token = p.word1
JOIN token_vectors v2 ON v2.token = p.word2 AND v2.shard = v1.shard
