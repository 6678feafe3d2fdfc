SELECT series_id, from_ts, to_ts, intensity_value, intensity_level FROM silver_detail
WHERE from_ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND from_ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
