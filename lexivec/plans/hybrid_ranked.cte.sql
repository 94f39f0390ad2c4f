-- Reciprocal rank fusion of the best 50 keyword and vector hits, ranked per question.
-- include: bm25_ranked
-- include: vector_ranked
SELECT query_id, rank::INTEGER AS rank, doc_id, chunk_id, score
FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_id, chunk_id) AS rank
    FROM (
        SELECT query_id, doc_id, chunk_id, sum(1.0 / (60 + rank)) AS score
        FROM (SELECT query_id, doc_id, chunk_id, rank FROM bm25_ranked WHERE rank <= 50
              UNION ALL
              SELECT query_id, doc_id, chunk_id, rank FROM vector_ranked WHERE rank <= 50)
        GROUP BY query_id, doc_id, chunk_id
    )
)
