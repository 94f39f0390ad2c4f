-- Java string hash of the id over its UTF-16 code units, modulo 2^32 read as signed; abs mod 4.
-- include: chunks
SELECT doc_id, shard, recorded_shard, list_bool_or(list_transform(shards, lambda s: s <> shard)) AS mismatch
FROM (
    SELECT doc_id, recorded_shard, shards,
           (abs(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 4)::INTEGER AS shard
    FROM (
        SELECT doc_id, recorded_shard, shards,
               list_reduce(list_prepend(0::BIGINT, units), lambda acc, u: (acc * 31 + u) % 4294967296) AS h
        FROM (
            SELECT doc_id, min(shard) AS recorded_shard, list(DISTINCT shard) AS shards,
                   flatten(list_transform(string_split(doc_id, ''), lambda ch:
                       CASE WHEN unicode(ch) < 65536 THEN [unicode(ch)::BIGINT]
                            ELSE [(55296 + ((unicode(ch) - 65536) >> 10))::BIGINT,
                                  (56320 + ((unicode(ch) - 65536) & 1023))::BIGINT] END)) AS units
            FROM chunks GROUP BY doc_id
        )
    )
)
