-- include: paper_vectors
SELECT doc_id, rank::INTEGER AS rank, related_id, score
FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, related_id) AS rank
    FROM (
        SELECT a.doc_id, b.doc_id AS related_id,
               coalesce(list_inner_product(a.vec, b.vec)
                   / nullif(sqrt(list_inner_product(a.vec, a.vec)) * sqrt(list_inner_product(b.vec, b.vec)), 0), 0) AS score
        FROM paper_vectors a JOIN paper_vectors b ON a.doc_id <> b.doc_id
    )
)
WHERE rank <= 5
