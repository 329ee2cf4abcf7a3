SELECT DISTINCT tt_raw AS time_text, ts_parsed AS event_time
FROM decoded WHERE obj_ok AND tt_raw IS NOT NULL
