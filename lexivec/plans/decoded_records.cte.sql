-- Every chunk record with its first failing check (reason NULL when valid).
SELECT record_id, shard, doc_id, chunk_id, text,
       CASE WHEN reason IS NULL THEN vec END AS vec, reason
FROM (
    SELECT *,
           CASE
               WHEN obj_type IS DISTINCT FROM 'OBJECT' THEN 'malformed'
               WHEN doc_type IS DISTINCT FROM 'VARCHAR' OR text_type IS DISTINCT FROM 'VARCHAR'
                    OR cid_type NOT IN ('BIGINT', 'UBIGINT') OR cid_type IS NULL
                    OR TRY_CAST(cid_raw AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_field'
               WHEN vec_type IS NULL OR vec_type = 'NULL' OR (vec_type = 'ARRAY' AND vec_len = 0) THEN 'no_vec'
               WHEN vec_type <> 'ARRAY' OR NOT all_numbers
                    OR NOT list_bool_and(list_transform(vec_d, lambda x: abs(x) <= 3.4028234663852886e38)) THEN 'bad_vec'
               WHEN vec_len <> 128 THEN 'wrong_dim'
           END AS reason,
           CASE WHEN obj_type = 'OBJECT' AND doc_type = 'VARCHAR' THEN doc_raw END AS doc_id,
           TRY_CAST(cid_raw AS INTEGER) AS chunk_id,
           CASE WHEN text_type = 'VARCHAR' THEN text_raw END AS text,
           list_transform(vec_d, lambda x: x::FLOAT) AS vec
    FROM (
        SELECT record_id, shard,
               json_type(j) AS obj_type,
               json_type(j, '$.doc_id') AS doc_type,
               json_extract_string(j, '$.doc_id') AS doc_raw,
               json_type(j, '$.chunk_id') AS cid_type,
               json_extract(j, '$.chunk_id')::VARCHAR AS cid_raw,
               json_type(j, '$.text') AS text_type,
               json_extract_string(j, '$.text') AS text_raw,
               json_type(j, '$.vec') AS vec_type,
               CASE WHEN json_type(j, '$.vec') = 'ARRAY' THEN json_array_length(j, '$.vec') END AS vec_len,
               CASE WHEN json_type(j, '$.vec') = 'ARRAY'
                    THEN list_bool_and(list_transform(json_extract(j, '$.vec[*]'),
                                       lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) END AS all_numbers,
               CASE WHEN json_type(j, '$.vec') = 'ARRAY'
                    THEN list_transform(json_extract(j, '$.vec[*]'), lambda x: TRY_CAST(x::VARCHAR AS DOUBLE)) END AS vec_d
        FROM (
            SELECT record_id, shard, CASE WHEN ok THEN value END::JSON AS j
            FROM (
                SELECT record_id, shard, value,
                       coalesce(json_valid(value), false)
                       AND NOT regexp_matches(regexp_replace(value, '"(\\.|[^"\\])*"', '""', 'g'), '(NaN|Infinity)')
                       AS ok
                FROM chunk_records
            )
        )
    )
)
