-- include: vocab_lines
SELECT line_id, shard, word, freq FROM vocab_lines
