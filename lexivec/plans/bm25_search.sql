-- include: bm25_hits
SELECT * FROM bm25_hits
