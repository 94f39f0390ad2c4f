SELECT shard, report, count(*) AS n_lines,
       count(*) FILTER (WHERE is_header) AS n_header,
       count(*) FILTER (WHERE good) AS n_good,
       count(*) FILTER (WHERE NOT is_header AND NOT good) AS n_bad
FROM (
    SELECT shard, report, is_header,
           NOT is_header AND t <> '' AND len(string_split(t, ',')) = len(string_split(header, ','))
           AND CASE WHEN report = 'vocab' THEN regexp_full_match(string_split(t, ',')[-1], '[+-]?[0-9]+')
                    ELSE regexp_full_match(string_split(t, ',')[-1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') END AS good
    FROM (
        SELECT *, t = header AS is_header
        FROM (
            SELECT shard, report,
                   regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t,
                   CASE report WHEN 'vocab' THEN 'word,freq' WHEN 'neighbors' THEN 'token,neighbor,similarity'
                               WHEN 'similarities' THEN 'word1,word2,similarity' ELSE 'a,b,c,predicted,score' END AS header
            FROM shard_reports
        )
    )
)
GROUP BY shard, report
