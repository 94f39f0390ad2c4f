-- BM25 top four chunks per question.
-- include: bm25_ranked
SELECT * FROM bm25_ranked WHERE rank <= 4
