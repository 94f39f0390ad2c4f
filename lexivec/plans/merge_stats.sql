-- include: vocab_lines
SELECT f.file, f.header, coalesce(n.n_rows, 0)::BIGINT AS n_rows
FROM (VALUES ('vocab.csv', 'word,freq', 'vocab'), ('neighbors.csv', 'token,neighbor,similarity', 'neighbors'),
             ('similarities.csv', 'word1,word2,similarity', 'similarities'),
             ('analogies.csv', 'a,b,c,predicted,score', 'analogies')) f(file, header, report)
LEFT JOIN (
    SELECT 'vocab' AS report, count(DISTINCT word) AS n_rows FROM vocab_lines
    UNION ALL
    SELECT report, count(*) FROM shard_reports
    WHERE report IN ('neighbors', 'similarities', 'analogies') AND line_no <> 1 GROUP BY report
) n USING (report)
