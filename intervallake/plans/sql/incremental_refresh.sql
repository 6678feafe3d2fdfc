SELECT series_id, date, round(avg(v), 9) AS intensity_mean, max(v) AS intensity_max,
       count(v) AS interval_count, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, TIMESTAMPTZ '2025-03-15 00:00:00+00' AS processed_ts
FROM (SELECT series_id, CAST(timezone('UTC', from_ts) AS DATE) AS date,
             year(timezone('UTC', from_ts)) AS y, month(timezone('UTC', from_ts)) AS m,
             coalesce(CASE WHEN NOT isnan(intensity_actual) THEN intensity_actual END,
                      CASE WHEN NOT isnan(intensity_forecast) THEN intensity_forecast END) AS v
      FROM (SELECT *, row_number() OVER (PARTITION BY series_id, from_ts, to_ts
                                         ORDER BY ingestion_ts, seq, region_id NULLS FIRST, intensity_actual NULLS FIRST,
                                                  intensity_forecast NULLS FIRST, date_part NULLS FIRST) AS rn
            FROM (SELECT * FROM stored_readings UNION ALL SELECT * FROM bulk_appended))
      WHERE rn = 1)
WHERE (y, m) IN (SELECT (year(timezone('UTC', from_ts)), month(timezone('UTC', from_ts))) FROM bulk_appended)
   OR (y IS NULL AND EXISTS (SELECT 1 FROM bulk_appended WHERE from_ts IS NULL))
GROUP BY series_id, date
