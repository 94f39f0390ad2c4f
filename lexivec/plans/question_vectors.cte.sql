-- Their vectors of 128 finite numbers.
SELECT question_id AS query_id, vec FROM judged_questions
WHERE len(vec) = 128 AND len(list_filter(vec, lambda x: isfinite(x))) = 128
