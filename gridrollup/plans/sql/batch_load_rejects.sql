SELECT load_id, region_id, asset_type, megawatts, pool_price_cad, grid_frequency_hz, 'missing_time' AS reject_reason
FROM grid_readings WHERE recorded_at IS NULL
