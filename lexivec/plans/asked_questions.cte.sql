-- Each distinct question with its month (UTC) and whether it has a search term.
SELECT query_id, date_trunc('month', any_value(asked_at) AT TIME ZONE 'UTC')::DATE AS month,
       coalesce(len(regexp_extract_all(lower(array_to_string(
           list_filter(string_split_regex(any_value(query), '[ \t\n\x0B\f\r]+'), lambda w: w NOT IN ('AND', 'OR', 'NOT')), ' ')),
           '[\p{L}\p{Nd}\p{M}_]')), 0) > 0 AS usable
FROM questions GROUP BY query_id
