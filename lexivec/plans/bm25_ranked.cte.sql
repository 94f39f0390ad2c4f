-- BM25 score of every (question, chunk) sharing a term, ranked; lengths quantised above 24 terms.
-- include: postings
-- include: question_terms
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
        CROSS JOIN (SELECT count(*) AS n, avg(dl) AS avgdl
                    FROM (SELECT DISTINCT doc_id, chunk_id, dl FROM postings)) c
        GROUP BY q.query_id, p.doc_id, p.chunk_id
    )
)
