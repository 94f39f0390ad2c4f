-- include: token_vectors_global
-- include: vocab_by_shard
SELECT token, rank::INTEGER AS rank, neighbor, similarity
FROM (
    SELECT *, row_number() OVER (PARTITION BY token ORDER BY round(similarity, 6) DESC, neighbor) AS rank
    FROM (
        SELECT p.word AS token, c.token AS neighbor,
               CASE WHEN list_inner_product(pv.vec, pv.vec) = 0 OR list_inner_product(c.vec, c.vec) = 0 THEN 0.0
                    ELSE list_inner_product(pv.vec, c.vec) / (sqrt(list_inner_product(pv.vec, pv.vec)) * sqrt(list_inner_product(c.vec, c.vec)))
               END AS similarity
        FROM (SELECT word FROM (SELECT word, sum(freq) AS freq FROM vocab_by_shard GROUP BY word)
              ORDER BY freq DESC, word LIMIT 50) p
        JOIN token_vectors_global pv ON pv.token = p.word
        JOIN token_vectors_global c ON c.token <> p.word
    )
)
WHERE rank <= 5
