-- Windows of 1800 words every 1550 words; the text is split at space, tab, LF, VT, FF and CR.
SELECT doc_id, (s.i // 1550)::INTEGER AS chunk_id, array_to_string(list_slice(words, s.i + 1, s.i + 1800), ' ') AS text
FROM (
    SELECT doc_id, list_filter(string_split_regex(text, '[ \t\n\x0B\f\r]+'), lambda w, i: i = 1 OR w <> '') AS words
    FROM documents
    WHERE text IS NOT NULL AND NOT regexp_full_match(text, '[ \t\n\x0B\f\r]+')
) d, LATERAL (SELECT unnest(range(0, greatest(len(words) - 250 - 1, 0) + 1, 1550)) AS i) s
