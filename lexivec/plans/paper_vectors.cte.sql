-- The mean vector of each document's chunks.
-- include: chunks
SELECT doc_id, list(m ORDER BY i) AS vec
FROM (SELECT doc_id, i, avg(vec[i]::DOUBLE) AS m FROM chunks, range(1, 129) r(i) GROUP BY doc_id, i)
GROUP BY doc_id
