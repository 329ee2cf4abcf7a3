WITH spikes AS (
    SELECT *, coalesce(recorded_at - lag(recorded_at) OVER (PARTITION BY region_id ORDER BY recorded_at) > INTERVAL 30 MINUTE, true) AS starts
    FROM stream_raw WHERE pool_price_cad > 180
),
numbered AS (
    SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY region_id ORDER BY recorded_at) AS episode FROM spikes
)
SELECT region_id, min(recorded_at) AS first_at, max(recorded_at) AS last_at, count(*) AS spikes, max(pool_price_cad) AS peak_price_cad,
       avg(megawatts) AS avg_megawatts
FROM numbered GROUP BY region_id, episode
