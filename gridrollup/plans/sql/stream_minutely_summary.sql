SELECT date_trunc('minute', recorded_at) AS window_start, region_id, avg(megawatts) AS avg_megawatts,
       count(*) AS total_samples
FROM stream_raw GROUP BY ALL
