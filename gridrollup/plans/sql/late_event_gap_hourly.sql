WITH newest AS (
    SELECT k, started_at,
           (SELECT date_trunc('hour', max(recorded_at)) FROM stream_raw s WHERE s.sent_at < r.started_at) AS nb
    FROM runs_ordered r
),
marks AS (
    SELECT k, (SELECT max(window_start) FROM prior_hourly) AS pm,
           max(nb) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM newest
),
cutoffs AS (
    SELECT k, date_trunc('hour', greatest(coalesce(pm, seen), coalesce(seen, pm)) - INTERVAL 0 MINUTE) AS cutoff FROM marks
),
fresh AS (
    SELECT date_trunc('hour', s.recorded_at) AS window_start, s.region_id, avg(s.megawatts) AS avg_megawatts,
           max(s.megawatts) AS max_megawatts, avg(s.pool_price_cad) AS avg_price_cad, count(*) AS total_samples
    FROM stream_visible s JOIN cutoffs c ON c.k = s.v
    WHERE c.cutoff IS NULL OR date_trunc('hour', s.recorded_at) >= c.cutoff
    GROUP BY ALL
),
fact AS (
    SELECT * FROM prior_hourly p WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.window_start = p.window_start AND f.region_id = p.region_id)
    UNION ALL SELECT * FROM fresh
)
SELECT r.window_start, r.region_id, r.total_samples AS rebuilt_samples,
       coalesce(f.total_samples, 0) AS fact_samples, r.total_samples - coalesce(f.total_samples, 0) AS missed_samples
FROM (SELECT date_trunc('hour', recorded_at) AS window_start, region_id, count(*) AS total_samples
      FROM stream_visible WHERE v IS NOT NULL GROUP BY ALL) r
LEFT JOIN fact f ON f.window_start = r.window_start AND f.region_id = r.region_id
WHERE r.total_samples <> coalesce(f.total_samples, 0)
