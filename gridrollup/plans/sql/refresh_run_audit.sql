WITH newest_h AS (
    SELECT k, run_id, started_at,
           (SELECT date_trunc('hour', max(recorded_at)) FROM stream_raw s WHERE s.sent_at < r.started_at) AS nb
    FROM runs_ordered r
),
newest_m AS (
    SELECT k, run_id, started_at,
           (SELECT date_trunc('minute', max(recorded_at)) FROM stream_raw s WHERE s.sent_at < r.started_at) AS nb
    FROM runs_ordered r
),
marks AS (
    SELECT 'hourly' AS fact, 'hour' AS grain, k, run_id, started_at, INTERVAL 0 MINUTE AS lookback,
           (SELECT max(window_start) FROM prior_hourly) AS pm,
           max(nb) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM newest_h
    UNION ALL
    SELECT 'minutely', 'minute', k, run_id, started_at, INTERVAL 5 MINUTE,
           (SELECT max(window_start) FROM prior_minutely),
           max(nb) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    FROM newest_m
),
cutoffs AS (
    SELECT *, greatest(coalesce(pm, seen), coalesce(seen, pm)) AS mark,
           date_trunc(grain, greatest(coalesce(pm, seen), coalesce(seen, pm)) - lookback) AS cutoff
    FROM marks
)
SELECT c.fact, c.run_id, c.started_at, c.mark, c.cutoff,
       count(s.v) AS arrived,
       count(s.v) FILTER (WHERE c.cutoff IS NOT NULL AND date_trunc(c.grain, s.recorded_at) < c.cutoff) AS missed
FROM cutoffs c LEFT JOIN stream_visible s ON s.v = c.k
GROUP BY c.fact, c.run_id, c.started_at, c.mark, c.cutoff
