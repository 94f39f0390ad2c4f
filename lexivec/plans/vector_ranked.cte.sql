-- Cosine of every chunk for every question vector of width 128, ranked per question.
-- include: chunks
SELECT query_id, rank::INTEGER AS rank, doc_id, chunk_id, score
FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_id, chunk_id) AS rank
    FROM (
        SELECT q.query_id, c.doc_id, c.chunk_id,
               CASE WHEN list_inner_product(q.vec::DOUBLE[], q.vec::DOUBLE[]) = 0
                         OR list_inner_product(c.vec::DOUBLE[], c.vec::DOUBLE[]) = 0 THEN 0.0
                    ELSE list_inner_product(q.vec::DOUBLE[], c.vec::DOUBLE[])
                         / (sqrt(list_inner_product(q.vec::DOUBLE[], q.vec::DOUBLE[]))
                            * sqrt(list_inner_product(c.vec::DOUBLE[], c.vec::DOUBLE[]))) END AS score
        FROM question_vectors q CROSS JOIN chunks c
        WHERE q.vec IS NOT NULL AND len(q.vec) = 128
    )
)
