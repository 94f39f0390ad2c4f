-- include: cosine_neighbors
SELECT shard, token, rank::INTEGER AS rank, neighbor, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY shard, token ORDER BY round(similarity, 6) DESC, neighbor) AS rank
      FROM cosine_neighbors)
WHERE rank <= 5
