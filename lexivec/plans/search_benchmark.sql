-- Benchmark questions against the documents chunked 64 words with 16 overlap (stride 48), BM25 top four.
WITH doc_chunks AS (
    SELECT doc_id, (s.i // 48)::INTEGER AS chunk_id, array_to_string(list_slice(words, s.i + 1, s.i + 64), ' ') AS text
    FROM (
        SELECT doc_id, list_filter(string_split_regex(text, '[ \t\n\x0B\f\r]+'), lambda w, i: i = 1 OR w <> '') AS words
        FROM documents
        WHERE text IS NOT NULL AND NOT regexp_full_match(text, '[ \t\n\x0B\f\r]+')
    ) d, LATERAL (SELECT unnest(range(0, greatest(len(words) - 16 - 1, 0) + 1, 48)) AS i) s
),
postings AS (
    SELECT term, doc_id, chunk_id, count(*) AS tf, any_value(dl) AS dl
    FROM (SELECT doc_id, chunk_id, len(terms) AS dl, unnest(terms) AS term
          FROM (SELECT doc_id, chunk_id,
                       regexp_extract_all(lower(text), '(?:\p{L}+(?:[.:''’]\p{L}+)*|\p{Nd}+(?:[.,;''’]\p{Nd}+)*|[\p{M}_]+)+') AS terms
                FROM doc_chunks))
    GROUP BY term, doc_id, chunk_id
),
question_terms AS (
    SELECT query_id, term, count(*) AS qtf
    FROM (SELECT item_id AS query_id,
                 unnest(regexp_extract_all(lower(array_to_string(
                     list_filter(string_split_regex(coalesce(text, ''), '[ \t\n\x0B\f\r]+'),
                                 lambda w: w <> '' AND w NOT IN ('AND', 'OR', 'NOT')), ' ')),
                     '(?:\p{L}+(?:[.:''’]\p{L}+)*|\p{Nd}+(?:[.,;''’]\p{Nd}+)*|[\p{M}_]+)+')) AS term
          FROM benchmark)
    GROUP BY query_id, term
)
SELECT query_id, rank::INTEGER AS rank, doc_id, chunk_id, score
FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_id, chunk_id) AS rank
    FROM (
        SELECT q.query_id, p.doc_id, p.chunk_id,
               sum(q.qtf * ln(1 + (c.n - d.df + 0.5) / (d.df + 0.5)) * p.tf
                   / (p.tf + 1.2 * (0.25 + 0.75 *
                       (CASE WHEN p.dl < 24 THEN p.dl
                             ELSE 24 + (p.dl - 24) - ((p.dl - 24) % pow(2, greatest(length(bin(p.dl - 24)) - 4, 0))::BIGINT)
                        END) / c.avgdl))) AS score
        FROM question_terms q
        JOIN postings p ON p.term = q.term
        JOIN (SELECT term, count(*) AS df FROM postings GROUP BY term) d ON d.term = q.term
        CROSS JOIN (SELECT count(*) AS n, avg(dl) AS avgdl FROM (SELECT DISTINCT doc_id, chunk_id, dl FROM postings)) c
        GROUP BY q.query_id, p.doc_id, p.chunk_id
    )
)
WHERE rank <= 4
