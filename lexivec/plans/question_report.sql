-- include: bm25_hits
-- include: asked_questions
SELECT month, count(*) AS n_questions, count(*) FILTER (NOT usable) AS n_unusable,
       count(*) FILTER (usable AND query_id NOT IN (SELECT query_id FROM bm25_hits)) AS n_no_hits,
       coalesce(any_value(n_papers), 0) AS n_papers, any_value(top_doc_id) AS top_doc_id, coalesce(any_value(n_top), 0) AS n_top
FROM asked_questions
LEFT JOIN (
    SELECT month, count(*) AS n_papers, first(doc_id ORDER BY n DESC, doc_id) AS top_doc_id, max(n) AS n_top
    FROM (SELECT month, doc_id, count(DISTINCT query_id) AS n FROM asked_questions JOIN bm25_hits USING (query_id) GROUP BY ALL)
    GROUP BY month
) USING (month)
GROUP BY month
