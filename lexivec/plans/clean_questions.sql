SELECT query_id, asked_at, logged_at, query, n_copies, n_terms,
       CASE WHEN query IS NULL THEN 'null'
            WHEN NOT regexp_matches(query, '[^ \t\n\x0B\f\r]') THEN 'blank'
            WHEN n_terms = 0 THEN 'no_terms' ELSE 'ok' END AS status,
       logged_at > asked_at + INTERVAL 1 HOUR AS late
FROM (
    SELECT query_id, any_value(asked_at) AS asked_at, any_value(logged_at) AS logged_at, any_value(query) AS query,
           count(*) AS n_copies,
           coalesce(len(regexp_extract_all(lower(array_to_string(
               list_filter(string_split_regex(coalesce(any_value(query), ''), '[ \t\n\x0B\f\r]+'),
                           lambda w: w <> '' AND w NOT IN ('AND', 'OR', 'NOT')), ' ')),
               '(?:\p{L}+(?:[.:''’]\p{L}+)*|\p{Nd}+(?:[.,;''’]\p{Nd}+)*|[\p{M}_]+)+')), 0)::INTEGER AS n_terms
    FROM questions GROUP BY query_id
)
