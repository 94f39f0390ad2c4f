-- include: token_vectors
SELECT t.triplet_id, t.shard, t.a, t.b, t.c, coalesce(b.predicted, '(none)') AS predicted, coalesce(b.score, 0.0) AS score
FROM (
    SELECT w.triplet_id, va.shard, w.a, w.b, w.c,
           list_transform(range(128), lambda i: va.vec[i + 1] - vb.vec[i + 1] + vc.vec[i + 1]) AS target
    FROM word_triplets w
    JOIN token_vectors va ON va.token = w.a
    JOIN token_vectors vb ON vb.token = w.b AND vb.shard = va.shard
    JOIN token_vectors vc ON vc.token = w.c AND vc.shard = va.shard
) t
LEFT JOIN (
    SELECT triplet_id, shard, predicted, score
    FROM (
        SELECT *, row_number() OVER (PARTITION BY triplet_id, shard ORDER BY round(score, 6) DESC, predicted) AS rn
        FROM (
            SELECT t2.triplet_id, t2.shard, v.token AS predicted,
                   CASE WHEN list_inner_product(t2.target, t2.target) = 0 OR list_inner_product(v.vec, v.vec) = 0 THEN 0.0
                        ELSE list_inner_product(t2.target, v.vec) / (sqrt(list_inner_product(t2.target, t2.target)) * sqrt(list_inner_product(v.vec, v.vec)))
                   END AS score
            FROM (
                SELECT w.triplet_id, va.shard, w.a, w.b, w.c,
                       list_transform(range(128), lambda i: va.vec[i + 1] - vb.vec[i + 1] + vc.vec[i + 1]) AS target
                FROM word_triplets w
                JOIN token_vectors va ON va.token = w.a
                JOIN token_vectors vb ON vb.token = w.b AND vb.shard = va.shard
                JOIN token_vectors vc ON vc.token = w.c AND vc.shard = va.shard
            ) t2
            JOIN token_vectors v ON v.shard = t2.shard AND v.token NOT IN (t2.a, t2.b, t2.c)
        )
    )
    WHERE rn = 1
) b ON b.triplet_id = t.triplet_id AND b.shard = t.shard
