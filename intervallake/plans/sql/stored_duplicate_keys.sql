SELECT series_id, from_ts, to_ts, count(*) AS copies,
       arg_min_null(seq, (ingestion_ts, seq)) AS kept_seq,
       arg_min_null(intensity_actual, (ingestion_ts, seq)) AS kept_actual,
       arg_min_null(intensity_forecast, (ingestion_ts, seq)) AS kept_forecast,
       count(DISTINCT (intensity_actual, intensity_forecast)) AS distinct_pairs
FROM stored_readings GROUP BY series_id, from_ts, to_ts HAVING count(*) > 1
