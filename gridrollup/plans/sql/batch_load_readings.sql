SELECT load_id, recorded_at, region_id, asset_type, megawatts, pool_price_cad, grid_frequency_hz,
       CAST(year(recorded_at) * 100 + month(recorded_at) AS INTEGER) AS yyyymm
FROM batch_raw
