SELECT series_id, region_id, batch_id, seq, from_ts, to_ts, intensity_actual, intensity_forecast,
       coalesce(intensity_actual, intensity_forecast) AS intensity_value, ingestion_ts
FROM landed_typed
