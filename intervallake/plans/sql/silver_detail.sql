-- Silver detail of stored_readings: first row per key by (ingestion_ts, seq), enriched.
SELECT series_id, region_id, from_ts, to_ts, intensity_actual, intensity_forecast, seq,
       ingestion_ts, date_part,
       CAST(timezone('UTC', from_ts) AS DATE) AS date,
       CAST(year(timezone('UTC', from_ts)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', from_ts)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', from_ts)) AS INTEGER) AS day,
       CAST(hour(timezone('UTC', from_ts)) AS INTEGER) AS hour,
       strftime(timezone('UTC', from_ts), '%A') AS weekday,
       intensity_value,
       CASE WHEN intensity_value IS NULL THEN 'unknown'
            WHEN intensity_value <= 100 THEN 'low'
            WHEN intensity_value <= 200 THEN 'moderate'
            WHEN intensity_value <= 300 THEN 'high'
            ELSE 'very high' END AS intensity_level,
       TIMESTAMPTZ '2025-03-15 00:00:00+00' AS processed_ts
FROM (
  SELECT *,
         coalesce(CASE WHEN NOT isnan(intensity_actual) THEN intensity_actual END,
                  CASE WHEN NOT isnan(intensity_forecast) THEN intensity_forecast END) AS intensity_value,
         row_number() OVER (PARTITION BY series_id, from_ts, to_ts
                            ORDER BY ingestion_ts, seq, region_id NULLS FIRST, intensity_actual NULLS FIRST,
                                     intensity_forecast NULLS FIRST, date_part NULLS FIRST) AS rn
  FROM stored_readings
) WHERE rn = 1
