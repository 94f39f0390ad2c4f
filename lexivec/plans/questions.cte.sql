-- Questions with a known source document, in the form of the question log.
SELECT question_id AS query_id, query FROM judged_questions
