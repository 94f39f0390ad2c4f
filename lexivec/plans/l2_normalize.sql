SELECT query_id,
       CASE WHEN n > 0 THEN list_transform(v, lambda x: x / n) ELSE v END AS vec,
       len(v)::INTEGER AS dim
FROM (
    SELECT query_id, vec::DOUBLE[] AS v,
           coalesce(sqrt(list_sum(list_transform(vec::DOUBLE[], lambda x: x * x))), 0) AS n
    FROM question_vectors WHERE vec IS NOT NULL
)
