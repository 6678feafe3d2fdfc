-- Typed landed records (lenient), with the raw bounds' validity.
SELECT series_id, region_id, batch_id, seq,
       @TS(interval_from) AS from_ts, @TS(interval_to) AS to_ts,
       @NUM(intensity_actual) AS intensity_actual, @NUM(intensity_forecast) AS intensity_forecast,
       ingestion_ts,
       (interval_from IS NOT NULL AND @TS(interval_from) IS NULL) AS bad_from,
       (interval_to IS NOT NULL AND @TS(interval_to) IS NULL) AS bad_to
FROM interval_readings
