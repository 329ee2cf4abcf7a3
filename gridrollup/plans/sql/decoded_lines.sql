-- Message lines decoded into typed candidate readings (DuckDB dialect).
-- Defines the CTEs msg_lines (one row per non-blank trimmed line) and
-- decoded (typed fields, reject_reason), stream_raw (stored stream rows with
-- their send time), batch_raw (stored batch rows) and prior_hourly /
-- prior_minutely (stored facts).  Times are naive UTC timestamps.
msg_split AS (
    SELECT topic, topic_partition, msg_offset, timezone('UTC', sent_at) AS sent_at,
           unnest(string_split(value, chr(10))) AS raw_line,
           generate_subscripts(string_split(value, chr(10)), 1) AS pos
    FROM grid_messages
    WHERE value IS NOT NULL
),
msg_lines AS (
    SELECT topic, topic_partition, msg_offset, sent_at,
           CAST(row_number() OVER (PARTITION BY topic, topic_partition, msg_offset ORDER BY pos) AS INTEGER) AS line_no,
           line
    FROM (SELECT *, trim(raw_line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS line FROM msg_split)
    WHERE line <> ''
),
json_lines AS (
    SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
    FROM msg_lines
),
fields AS (
    SELECT *,
           j IS NOT NULL AS obj_ok,
           CASE WHEN json_type(j, '$.recorded_at') = 'VARCHAR' THEN json_extract_string(j, '$.recorded_at') END AS tt_raw,
           CASE WHEN json_type(j, '$.recorded_at') = 'VARCHAR'
                THEN trim(json_extract_string(j, '$.recorded_at'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS tt,
           coalesce(json_extract_string(j, '$.region_id'), '') AS f_region,
           coalesce(json_extract_string(j, '$.asset_type'), '') AS f_asset,
           json_type(j, '$.megawatts') AS mw_type, json_extract_string(j, '$.megawatts') AS mw_text,
           json_type(j, '$.pool_price_cad') AS pr_type, json_extract_string(j, '$.pool_price_cad') AS pr_text
    FROM json_lines
),
timed AS (
    SELECT *,
        CASE
        WHEN regexp_full_match(tt, '\d{10}') THEN timezone('UTC', to_timestamp(CAST(tt AS BIGINT)))
        WHEN regexp_full_match(tt, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN
            try_strptime(regexp_extract(tt, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})', 1) || ' '
                         || regexp_extract(tt, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})', 2), '%Y-%m-%d %H:%M:%S')
            - CASE WHEN regexp_matches(tt, '[+-]\d{2}:\d{2}$')
                   THEN (CASE WHEN regexp_extract(tt, '([+-])(\d{2}):(\d{2})$', 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(regexp_extract(tt, '([+-])(\d{2}):(\d{2})$', 2) AS INTEGER) * INTERVAL 1 HOUR
                           + CAST(regexp_extract(tt, '([+-])(\d{2}):(\d{2})$', 3) AS INTEGER) * INTERVAL 1 MINUTE)
                   ELSE INTERVAL 0 SECOND END
        WHEN regexp_full_match(tt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(tt || ' 00:00:00', '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(tt, '\d{14}') THEN
            try_strptime(substr(tt, 1, 4) || '-' || substr(tt, 5, 2) || '-' || substr(tt, 7, 2) || ' '
                         || substr(tt, 9, 2) || ':' || substr(tt, 11, 2) || ':' || substr(tt, 13, 2), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(tt, '[A-Za-z]{3}, \d{2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} GMT')
             AND list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], substr(tt, 9, 3)) IS NOT NULL THEN
            try_strptime(substr(tt, 13, 4) || '-'
                         || lpad(CAST(list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], substr(tt, 9, 3)) AS VARCHAR), 2, '0')
                         || '-' || substr(tt, 6, 2) || ' ' || substr(tt, 18, 8), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(tt, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN
            try_strptime(substr(tt, 7, 4) || '-' || substr(tt, 4, 2) || '-' || substr(tt, 1, 2) || ' ' || substr(tt, 12, 8), '%Y-%m-%d %H:%M:%S')
        END AS ts_parsed
    FROM fields
),
measured AS (
    SELECT *,
        CAST(CASE WHEN mw_type IS NULL OR mw_type = 'NULL' THEN 0
             WHEN mw_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(mw_text AS DOUBLE)
             WHEN mw_type = 'VARCHAR' AND regexp_full_match(mw_text, '-?[0-9]+(\.[0-9]+)?') THEN CAST(mw_text AS DOUBLE)
             END AS FLOAT) AS mw_val,
        mw_type IS NULL OR mw_type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            OR (mw_type = 'VARCHAR' AND regexp_full_match(mw_text, '-?[0-9]+(\.[0-9]+)?')) AS mw_ok,
        CAST(CASE WHEN pr_type IS NULL OR pr_type = 'NULL' THEN 0
             WHEN pr_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(pr_text AS DOUBLE)
             WHEN pr_type = 'VARCHAR' AND regexp_full_match(pr_text, '-?[0-9]+(\.[0-9]+)?') THEN CAST(pr_text AS DOUBLE)
             END AS FLOAT) AS pr_val,
        pr_type IS NULL OR pr_type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            OR (pr_type = 'VARCHAR' AND regexp_full_match(pr_text, '-?[0-9]+(\.[0-9]+)?')) AS pr_ok
    FROM timed
),
classified AS (
    SELECT *,
        CASE WHEN NOT obj_ok THEN 'bad_json'
             WHEN ts_parsed IS NULL THEN 'bad_time'
             WHEN NOT (mw_ok AND pr_ok) THEN 'bad_measure' END AS reject_reason
    FROM measured
),
decoded AS (
    SELECT topic, topic_partition, msg_offset, line_no, sent_at,
           CASE WHEN reject_reason IS NULL THEN ts_parsed END AS recorded_at,
           CASE WHEN reject_reason IS NULL THEN f_region END AS region_id,
           CASE WHEN reject_reason IS NULL THEN f_asset END AS asset_type,
           CASE WHEN reject_reason IS NULL THEN mw_val END AS megawatts,
           CASE WHEN reject_reason IS NULL THEN pr_val END AS pool_price_cad,
           reject_reason, line, obj_ok, tt_raw, ts_parsed, f_region, f_asset, j
    FROM classified
),
stream_raw AS (
    SELECT recorded_at, region_id, asset_type, megawatts, pool_price_cad,
           CAST(year(recorded_at) * 100 + month(recorded_at) AS INTEGER) AS yyyymm, sent_at
    FROM decoded WHERE reject_reason IS NULL
),
batch_raw AS (
    SELECT load_id, date_trunc('millisecond', timezone('UTC', recorded_at)) AS recorded_at,
           coalesce(region_id, '') AS region_id, coalesce(asset_type, '') AS asset_type,
           CAST(coalesce(megawatts, 0) AS FLOAT) AS megawatts,
           CAST(coalesce(pool_price_cad, 0) AS FLOAT) AS pool_price_cad,
           CAST(coalesce(grid_frequency_hz, 60.0) AS FLOAT) AS grid_frequency_hz
    FROM grid_readings WHERE recorded_at IS NOT NULL
),
prior_hourly AS (
    SELECT timezone('UTC', window_start) AS window_start, region_id, avg_megawatts, max_megawatts,
           avg_price_cad, total_samples FROM fact_hourly_prior
),
prior_minutely AS (
    SELECT timezone('UTC', window_start) AS window_start, region_id, avg_megawatts, max_megawatts,
           avg_price_cad, total_samples FROM fact_minutely_prior
),
runs_ordered AS (
    SELECT run_id, timezone('UTC', started_at) AS started_at,
           row_number() OVER (ORDER BY started_at, run_id) AS k
    FROM refresh_runs
),
stream_visible AS (
    -- each stream row with the first run that can see it (NULL: none)
    SELECT s.*, (SELECT min(k) FROM runs_ordered r WHERE r.started_at > s.sent_at) AS v
    FROM stream_raw s
)
