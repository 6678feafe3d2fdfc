SELECT series_id, date, from_ts AS peak_from, to_ts AS peak_to, intensity_value AS peak_value,
       hour AS peak_hour
FROM (SELECT *, max(intensity_value) OVER (PARTITION BY series_id, date) AS peak
      FROM silver_detail WHERE from_ts IS NOT NULL AND intensity_value IS NOT NULL)
WHERE intensity_value = peak
