SELECT timezone('UTC', recorded_at) AS recorded_at, region_id, asset_type, megawatts, pool_price_cad, grid_frequency_hz,
       count(*) AS copies, count(DISTINCT load_id) AS loads
FROM grid_readings
GROUP BY ALL HAVING count(*) >= 2
