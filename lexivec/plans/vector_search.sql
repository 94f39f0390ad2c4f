-- include: vector_ranked
SELECT * FROM vector_ranked WHERE rank <= 4
