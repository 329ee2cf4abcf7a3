WITH newest AS (
    SELECT k, started_at,
           (SELECT date_trunc('minute', max(recorded_at)) FROM stream_raw s WHERE s.sent_at < r.started_at) AS nb
    FROM runs_ordered r
),
marks AS (
    SELECT k, (SELECT max(window_start) FROM prior_minutely) AS pm,
           max(nb) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM newest
),
cutoffs AS (
    SELECT k, date_trunc('minute', greatest(coalesce(pm, seen), coalesce(seen, pm)) - INTERVAL 5 MINUTE) AS cutoff FROM marks
),
fresh AS (
    SELECT date_trunc('minute', s.recorded_at) AS window_start, s.region_id, avg(s.megawatts) AS avg_megawatts,
           max(s.megawatts) AS max_megawatts, avg(s.pool_price_cad) AS avg_price_cad, count(*) AS total_samples
    FROM stream_visible s JOIN cutoffs c ON c.k = s.v
    WHERE c.cutoff IS NULL OR date_trunc('minute', s.recorded_at) >= c.cutoff
    GROUP BY ALL
),
fact AS (
    SELECT * FROM prior_minutely p WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.window_start = p.window_start AND f.region_id = p.region_id)
    UNION ALL SELECT * FROM fresh
)
SELECT column_name, failures, failures = 0 AS passed FROM (
    SELECT 'window_start' AS column_name, count(*) FILTER (WHERE window_start IS NULL) AS failures FROM fact
    UNION ALL SELECT 'region_id', count(*) FILTER (WHERE region_id IS NULL) FROM fact
    UNION ALL SELECT 'avg_megawatts', count(*) FILTER (WHERE avg_megawatts IS NULL) FROM fact)
