WITH rebuilt AS (
    SELECT date_trunc('hour', recorded_at) AS window_start, region_id, avg(megawatts) AS avg_megawatts,
           max(megawatts) AS max_megawatts, avg(pool_price_cad) AS avg_price_cad, count(*) AS total_samples
    FROM stream_raw GROUP BY ALL
)
SELECT * FROM prior_hourly p WHERE NOT EXISTS (SELECT 1 FROM rebuilt r WHERE r.window_start = p.window_start AND r.region_id = p.region_id)
UNION ALL SELECT * FROM rebuilt
