SELECT date_trunc('hour', recorded_at) AS window_start, region_id,
       CAST(avg(megawatts) AS FLOAT) AS avg_mw, max(megawatts) AS max_mw,
       CAST(avg(pool_price_cad) AS FLOAT) AS avg_price, count(*) AS total_records
FROM batch_raw GROUP BY ALL
