SELECT series_id, batch_id, seq, interval_from, interval_to,
       (interval_from IS NOT NULL AND @TS(interval_from) IS NULL) AS bad_from,
       (interval_to IS NOT NULL AND @TS(interval_to) IS NULL) AS bad_to, ingestion_ts
FROM interval_readings
WHERE (interval_from IS NOT NULL AND @TS(interval_from) IS NULL)
   OR (interval_to IS NOT NULL AND @TS(interval_to) IS NULL)
