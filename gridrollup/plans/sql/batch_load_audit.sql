SELECT 'grid_telemetry' AS table_name, count(*) AS row_count FROM batch_raw
UNION ALL
SELECT 'hourly_regional_summary', count(*) FROM (SELECT DISTINCT date_trunc('hour', recorded_at), region_id FROM batch_raw)
