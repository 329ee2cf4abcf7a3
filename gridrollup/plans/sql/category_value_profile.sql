SELECT source, column_name, value, count(*) AS rows,
       coalesce(CASE WHEN column_name = 'region_id' THEN value IN ('CALGARY', 'EDMONTON', 'CENTRAL', 'NORTH', 'SOUTH')
                     ELSE value IN ('GAS', 'WIND', 'SOLAR', 'HYDRO') END, false) AS canonical
FROM (
    SELECT 'grid_readings' AS source, 'region_id' AS column_name, region_id AS value FROM grid_readings
    UNION ALL SELECT 'grid_readings', 'asset_type', asset_type FROM grid_readings
    UNION ALL SELECT 'grid_messages', 'region_id', f_region FROM decoded WHERE obj_ok
    UNION ALL SELECT 'grid_messages', 'asset_type', f_asset FROM decoded WHERE obj_ok
)
GROUP BY source, column_name, value
