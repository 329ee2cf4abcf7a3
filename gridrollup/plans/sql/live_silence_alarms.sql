WITH arrivals AS (
    SELECT DISTINCT region_id, asset_type, sent_at FROM stream_raw
),
waits AS (
    SELECT *, lead(sent_at) OVER (PARTITION BY region_id, asset_type ORDER BY sent_at) AS next_at FROM arrivals
)
SELECT region_id, asset_type, sent_at AS last_sent_at, sent_at + INTERVAL 1 HOUR AS raised_at, next_at AS cleared_at FROM waits
WHERE coalesce(next_at, (SELECT max(timezone('UTC', sent_at)) FROM grid_messages)) > sent_at + INTERVAL 1 HOUR
