SELECT report, shard, line_no, line
FROM shard_reports
WHERE report IN ('neighbors', 'similarities', 'analogies') AND line_no <> 1
