-- include: questions
-- include: bm25_hits
SELECT count(*) AS n_questions, count(*) FILTER (found) AS n_found, count(*) FILTER (found) / nullif(count(*), 0) AS share
FROM (
    SELECT EXISTS (SELECT 1 FROM bm25_hits h WHERE h.query_id = j.question_id AND h.doc_id = j.doc_id) AS found
    FROM judged_questions j
    WHERE doc_id IS NOT NULL
)
