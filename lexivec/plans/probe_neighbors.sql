-- include: token_vectors_global
SELECT probe, rank::INTEGER AS rank, neighbor, similarity
FROM (
    SELECT *, row_number() OVER (PARTITION BY probe ORDER BY round(similarity, 6) DESC, neighbor) AS rank
    FROM (
        SELECT p.word AS probe, c.token AS neighbor,
               CASE WHEN list_inner_product(pv.vec, pv.vec) = 0 OR list_inner_product(c.vec, c.vec) = 0 THEN 0.0
                    ELSE list_inner_product(pv.vec, c.vec) / (sqrt(list_inner_product(pv.vec, pv.vec)) * sqrt(list_inner_product(c.vec, c.vec)))
               END AS similarity
        FROM (SELECT word1 AS word FROM word_pairs WHERE word1 IS NOT NULL
              UNION SELECT word2 FROM word_pairs WHERE word2 IS NOT NULL) p
        JOIN token_vectors_global pv ON pv.token = p.word
        JOIN token_vectors_global c ON c.token <> p.word
    )
)
WHERE rank <= 10
