-- include: rag_context
SELECT r.query_id,
       [{'role': 'system', 'content': 'You are an assistant that summarizes information from software engineering research papers.'},
        {'role': 'user', 'content': 'Given the following context, answer the question:' || chr(10) || chr(10) || r.context
                                    || chr(10) || chr(10) || 'Question: ' || coalesce(q.query, '')}] AS messages
FROM rag_context r
JOIN (SELECT query_id, any_value(query) AS query FROM questions GROUP BY query_id) q USING (query_id)
