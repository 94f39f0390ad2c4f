-- include: decoded_records
SELECT shard, reason, count(*) AS n_records
FROM (
    SELECT shard, reason FROM decoded_records WHERE reason IS NOT NULL
    UNION ALL
    SELECT shard, 'conflict' AS reason
    FROM (SELECT *, count(DISTINCT struct_pack(shard := shard, text := text, vec := vec::VARCHAR))
                        OVER (PARTITION BY doc_id, chunk_id) AS n_versions
          FROM decoded_records WHERE reason IS NULL)
    WHERE n_versions > 1
)
GROUP BY shard, reason
