WITH newest AS (
    SELECT k, started_at,
           (SELECT date_trunc('hour', max(recorded_at)) FROM stream_raw s WHERE s.sent_at < r.started_at) AS nb_h,
           (SELECT date_trunc('minute', max(recorded_at)) FROM stream_raw s WHERE s.sent_at < r.started_at) AS nb_m
    FROM runs_ordered r
),
marks AS (
    SELECT k,
           (SELECT max(window_start) FROM prior_hourly) AS pm_h,
           max(nb_h) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_h,
           (SELECT max(window_start) FROM prior_minutely) AS pm_m,
           max(nb_m) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_m
    FROM newest
),
cutoffs AS (
    SELECT k,
           date_trunc('hour', greatest(coalesce(pm_h, seen_h), coalesce(seen_h, pm_h))) AS cut_h,
           date_trunc('minute', greatest(coalesce(pm_m, seen_m), coalesce(seen_m, pm_m)) - INTERVAL 5 MINUTE) AS cut_m
    FROM marks
),
fresh_h AS (
    SELECT date_trunc('hour', s.recorded_at) AS window_start, s.region_id
    FROM stream_visible s JOIN cutoffs c ON c.k = s.v
    WHERE c.cut_h IS NULL OR date_trunc('hour', s.recorded_at) >= c.cut_h
),
fresh_m AS (
    SELECT date_trunc('minute', s.recorded_at) AS window_start, s.region_id
    FROM stream_visible s JOIN cutoffs c ON c.k = s.v
    WHERE c.cut_m IS NULL OR date_trunc('minute', s.recorded_at) >= c.cut_m
),
fact_h AS (SELECT window_start, region_id FROM prior_hourly UNION ALL SELECT * FROM fresh_h),
fact_m AS (SELECT window_start, region_id FROM prior_minutely UNION ALL SELECT * FROM fresh_m),
sides AS (
    SELECT 'hourly' AS fact, 3600 AS step, region_id, f.newest_fact_bucket, d.newest_reading_bucket
    FROM (SELECT region_id, max(window_start) AS newest_fact_bucket FROM fact_h GROUP BY 1) f
    FULL OUTER JOIN (SELECT region_id, max(date_trunc('hour', recorded_at)) AS newest_reading_bucket
                     FROM stream_visible WHERE v IS NOT NULL GROUP BY 1) d USING (region_id)
    UNION ALL
    SELECT 'minutely', 60, region_id, f.newest_fact_bucket, d.newest_reading_bucket
    FROM (SELECT region_id, max(window_start) AS newest_fact_bucket FROM fact_m GROUP BY 1) f
    FULL OUTER JOIN (SELECT region_id, max(date_trunc('minute', recorded_at)) AS newest_reading_bucket
                     FROM stream_visible WHERE v IS NOT NULL GROUP BY 1) d USING (region_id)
)
SELECT fact, region_id, newest_fact_bucket, newest_reading_bucket,
       CAST((epoch(newest_reading_bucket) - epoch(newest_fact_bucket)) / step AS BIGINT) AS lag_buckets
FROM sides
