SELECT topic, topic_partition, msg_offset, line_no, sent_at, recorded_at, region_id, asset_type,
       megawatts, pool_price_cad, reject_reason
FROM decoded
