SELECT coalesce(reject_reason, 'accepted') AS outcome, count(*) AS lines,
       count(DISTINCT (topic, topic_partition, msg_offset)) AS messages
FROM decoded GROUP BY 1
UNION ALL
SELECT 'no_line', CAST(0 AS BIGINT), count(*)
FROM grid_messages m
WHERE NOT EXISTS (SELECT 1 FROM msg_lines l WHERE l.topic = m.topic AND l.topic_partition = m.topic_partition
                  AND l.msg_offset = m.msg_offset)
HAVING count(*) > 0
