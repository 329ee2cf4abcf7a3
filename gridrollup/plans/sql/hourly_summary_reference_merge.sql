SELECT window_start, region_id, CAST(sum(avg_mw) AS FLOAT) AS avg_mw, CAST(sum(max_mw) AS FLOAT) AS max_mw,
       CAST(sum(avg_price) AS FLOAT) AS avg_price, CAST(sum(total_records) AS BIGINT) AS total_records
FROM (SELECT load_id, date_trunc('hour', recorded_at) AS window_start, region_id,
             CAST(avg(megawatts) AS FLOAT) AS avg_mw, max(megawatts) AS max_mw,
             CAST(avg(pool_price_cad) AS FLOAT) AS avg_price, count(*) AS total_records
      FROM batch_raw GROUP BY ALL)
GROUP BY window_start, region_id
