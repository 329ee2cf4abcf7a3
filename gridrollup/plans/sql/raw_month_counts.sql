SELECT 'grid_telemetry' AS table_name, CAST(year(recorded_at) * 100 + month(recorded_at) AS INTEGER) AS yyyymm,
       count(*) AS rows, min(recorded_at) AS first_at, max(recorded_at) AS last_at
FROM batch_raw GROUP BY ALL
UNION ALL
SELECT 'raw_kafka_telemetry', yyyymm, count(*), min(recorded_at), max(recorded_at)
FROM stream_raw GROUP BY ALL
