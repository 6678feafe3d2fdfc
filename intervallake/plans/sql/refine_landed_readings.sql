SELECT series_id, region_id, batch_id, seq, from_ts, to_ts, intensity_actual, intensity_forecast,
       ingestion_ts,
       CAST(timezone('UTC', from_ts) AS DATE) AS date,
       CAST(year(timezone('UTC', from_ts)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', from_ts)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', from_ts)) AS INTEGER) AS day,
       CAST(hour(timezone('UTC', from_ts)) AS INTEGER) AS hour,
       strftime(timezone('UTC', from_ts), '%A') AS weekday,
       coalesce(intensity_actual, intensity_forecast) AS intensity_value,
       CASE WHEN coalesce(intensity_actual, intensity_forecast) IS NULL THEN 'unknown'
            WHEN coalesce(intensity_actual, intensity_forecast) <= 100 THEN 'low'
            WHEN coalesce(intensity_actual, intensity_forecast) <= 200 THEN 'moderate'
            WHEN coalesce(intensity_actual, intensity_forecast) <= 300 THEN 'high'
            ELSE 'very high' END AS intensity_level,
       TIMESTAMPTZ '2025-03-15 00:00:00+00' AS processed_ts
FROM (SELECT *, row_number() OVER (PARTITION BY series_id, from_ts, to_ts
                                   ORDER BY ingestion_ts, batch_id, seq, region_id NULLS FIRST,
                                            intensity_actual NULLS FIRST, intensity_forecast NULLS FIRST) AS rn
      FROM landed_typed) WHERE rn = 1
