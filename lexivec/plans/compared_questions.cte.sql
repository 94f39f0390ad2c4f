-- Questions that keyword and vector search can both look for.
SELECT question_id AS query_id, doc_id
FROM judged_questions
WHERE doc_id IS NOT NULL
  AND question_id IN (SELECT query_id FROM question_terms)
  AND question_id IN (SELECT query_id FROM question_vectors)
