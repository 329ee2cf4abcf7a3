SELECT date_trunc('hour', recorded_at) AS window_start,
       CASE grouping(region_id, asset_type) WHEN 0 THEN 'region_asset' WHEN 1 THEN 'region' WHEN 2 THEN 'asset' ELSE 'all' END AS level,
       region_id, asset_type, avg(megawatts) AS avg_megawatts, max(megawatts) AS max_megawatts, avg(pool_price_cad) AS avg_price_cad,
       count(*) AS total_samples
FROM stream_raw
GROUP BY date_trunc('hour', recorded_at), GROUPING SETS ((region_id, asset_type), (region_id), (asset_type), ())
