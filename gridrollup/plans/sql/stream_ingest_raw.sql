SELECT recorded_at, region_id, asset_type, megawatts, pool_price_cad, yyyymm FROM stream_raw
