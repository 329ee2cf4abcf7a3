SELECT region_id, count(*) AS readings, count(*) FILTER (WHERE lateness < 0) AS ahead,
       count(*) FILTER (WHERE lateness > 3600) AS over_hour,
       min(lateness) AS min_lateness_s, max(lateness) AS max_lateness_s, avg(lateness) AS avg_lateness_s
FROM (SELECT region_id, (epoch_us(sent_at) - epoch_us(recorded_at)) / 1000000.0 AS lateness
      FROM decoded WHERE reject_reason IS NULL)
GROUP BY region_id
