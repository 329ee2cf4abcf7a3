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
mark AS (SELECT k, greatest(coalesce(pm, seen), coalesce(seen, pm)) AS m FROM marks),
lookbacks AS (SELECT CAST(range AS INTEGER) AS lb FROM range(0, 49))
SELECT l.lb AS lookback_hours,
       (SELECT count(*) FROM stream_visible WHERE v IS NOT NULL) AS visible,
       count(*) FILTER (WHERE s.v IS NOT NULL AND (mk.m IS NULL OR date_trunc('hour', mk.m - l.lb * INTERVAL 1 HOUR) <= date_trunc('hour', s.recorded_at))) AS counted,
       (SELECT count(*) FROM stream_visible WHERE v IS NOT NULL)
         - count(*) FILTER (WHERE s.v IS NOT NULL AND (mk.m IS NULL OR date_trunc('hour', mk.m - l.lb * INTERVAL 1 HOUR) <= date_trunc('hour', s.recorded_at))) AS missed
FROM lookbacks l CROSS JOIN stream_visible s LEFT JOIN mark mk ON mk.k = s.v
GROUP BY l.lb
