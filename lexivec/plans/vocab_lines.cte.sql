-- Parsed vocab report lines: split at the first comma, fields trimmed of characters up to U+0020,
-- counts that are not whole 64-bit numbers read as 0.
SELECT line_id, shard,
       regexp_replace(substr(line, 1, instr(line, ',') - 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word,
       coalesce(CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS BIGINT) END, 0) AS freq
FROM (
    SELECT *, regexp_replace(substr(line, instr(line, ',') + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS c
    FROM shard_reports
    WHERE report = 'vocab' AND line_no <> 1 AND instr(line, ',') > 0
)
