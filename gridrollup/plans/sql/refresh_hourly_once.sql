WITH cutoff AS (SELECT date_trunc('hour', max(window_start)) AS c FROM prior_hourly),
delta AS (
    SELECT date_trunc('hour', recorded_at) AS window_start, region_id, avg(megawatts) AS avg_megawatts,
           max(megawatts) AS max_megawatts, avg(pool_price_cad) AS avg_price_cad, count(*) AS total_samples
    FROM stream_raw WHERE recorded_at >= (SELECT c FROM cutoff) GROUP BY ALL
)
SELECT * FROM prior_hourly p WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.window_start = p.window_start AND d.region_id = p.region_id)
UNION ALL SELECT * FROM delta
