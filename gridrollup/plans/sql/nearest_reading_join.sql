WITH live AS (
    SELECT region_id, asset_type, recorded_at, megawatts FROM decoded WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY region_id, asset_type, recorded_at
                               ORDER BY sent_at DESC, topic DESC, topic_partition DESC, msg_offset DESC, line_no DESC) = 1
),
earlier AS (
    SELECT b.*, l.recorded_at AS before_at, l.megawatts AS before_mw FROM batch_raw b ASOF LEFT JOIN live l
    ON b.region_id = l.region_id AND b.asset_type = l.asset_type AND b.recorded_at >= l.recorded_at
),
both_sides AS (
    SELECT b.*, l.recorded_at AS after_at, l.megawatts AS after_mw FROM earlier b ASOF LEFT JOIN live l
    ON b.region_id = l.region_id AND b.asset_type = l.asset_type AND b.recorded_at <= l.recorded_at
),
chosen AS (
    SELECT *, after_at IS NULL OR coalesce(recorded_at - before_at <= after_at - recorded_at, false) AS back FROM both_sides
)
SELECT load_id, recorded_at, region_id, asset_type, megawatts, CASE WHEN back THEN before_at ELSE after_at END AS live_recorded_at,
       CASE WHEN back THEN before_mw ELSE after_mw END AS live_megawatts,
       epoch_ms(CASE WHEN back THEN before_at ELSE after_at END) - epoch_ms(recorded_at) AS gap_ms
FROM chosen
