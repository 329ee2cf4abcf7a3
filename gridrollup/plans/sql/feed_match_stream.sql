SELECT topic, topic_partition, msg_offset, line_no, d.recorded_at, d.region_id, d.asset_type, count(b.load_id) AS confirmations
FROM decoded d LEFT JOIN batch_raw b
  ON d.region_id = b.region_id AND d.asset_type = b.asset_type
 AND b.recorded_at BETWEEN d.recorded_at - INTERVAL 60 SECOND AND d.recorded_at + INTERVAL 60 SECOND
WHERE reject_reason IS NULL GROUP BY ALL
