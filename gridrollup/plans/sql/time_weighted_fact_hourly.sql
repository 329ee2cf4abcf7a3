WITH at_once AS (
    SELECT region_id, asset_type, recorded_at, avg(megawatts) AS mw, avg(pool_price_cad) AS price, count(*) AS n
    FROM stream_raw GROUP BY ALL
),
held AS (
    SELECT *, least(coalesce(lead(recorded_at) OVER (PARTITION BY region_id, asset_type ORDER BY recorded_at), recorded_at + INTERVAL 1 HOUR),
                    recorded_at + INTERVAL 1 HOUR) AS until
    FROM at_once
),
pieces AS (
    SELECT *, unnest(range(date_trunc('hour', recorded_at), until, INTERVAL 1 HOUR)) AS window_start FROM held
),
weighted AS (
    SELECT *, epoch(least(until, window_start + INTERVAL 1 HOUR)) - epoch(greatest(recorded_at, window_start)) AS seconds FROM pieces
)
SELECT window_start, region_id, asset_type, CAST(sum(seconds) AS BIGINT) AS covered_seconds, sum(mw * seconds) / sum(seconds) AS avg_megawatts,
       sum(price * seconds) / sum(seconds) AS avg_price_cad, CAST(sum(CASE WHEN recorded_at >= window_start THEN n ELSE 0 END) AS BIGINT) AS samples
FROM weighted GROUP BY ALL
