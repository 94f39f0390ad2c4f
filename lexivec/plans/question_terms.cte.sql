-- Search terms of each distinct question, standalone AND / OR / NOT left out, with counts.
SELECT query_id, term, count(*) AS qtf
FROM (
    SELECT query_id,
           unnest(regexp_extract_all(lower(array_to_string(
               list_filter(string_split_regex(coalesce(query, ''), '[ \t\n\x0B\f\r]+'),
                           lambda w: w <> '' AND w NOT IN ('AND', 'OR', 'NOT')), ' ')),
               '(?:\p{L}+(?:[.:''’]\p{L}+)*|\p{Nd}+(?:[.,;''’]\p{Nd}+)*|[\p{M}_]+)+')) AS term
    FROM (SELECT query_id, any_value(query) AS query FROM questions GROUP BY query_id)
)
GROUP BY query_id, term
