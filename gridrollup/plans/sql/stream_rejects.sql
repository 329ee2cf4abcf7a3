SELECT topic, topic_partition, msg_offset, line_no, sent_at, line AS raw_line, reject_reason
FROM decoded WHERE reject_reason IS NOT NULL
