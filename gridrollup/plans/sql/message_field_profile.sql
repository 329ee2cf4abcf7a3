SELECT field_name, count(*) AS lines,
       field_name IN ('recorded_at', 'region_id', 'asset_type', 'megawatts', 'pool_price_cad') AS declared
FROM (SELECT unnest(json_keys(j)) AS field_name FROM decoded WHERE obj_ok)
GROUP BY field_name
