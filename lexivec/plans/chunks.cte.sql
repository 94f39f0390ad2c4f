-- The valid chunk table: strict JSON objects with a string doc_id, an int-range integer
-- chunk_id, a string text and exactly 128 finite numbers in vec; exact repeats collapse
-- and keys whose valid records differ are dropped.
-- include: decoded_records
SELECT shard, doc_id, chunk_id, text, vec
FROM (
    SELECT *,
           count(DISTINCT struct_pack(shard := shard, text := text, vec := vec::VARCHAR))
               OVER (PARTITION BY doc_id, chunk_id) AS n_versions,
           row_number() OVER (PARTITION BY doc_id, chunk_id ORDER BY record_id) AS nth
    FROM decoded_records
    WHERE reason IS NULL
)
WHERE n_versions = 1 AND nth = 1
