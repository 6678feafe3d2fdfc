SELECT series_id, date, count(*) AS intervals,
       count(CASE WHEN NOT isnan(intensity_actual) THEN 1 END) AS actual_count,
       count(CASE WHEN (intensity_actual IS NULL OR isnan(intensity_actual))
                   AND NOT isnan(intensity_forecast) THEN 1 END) AS forecast_count,
       count(CASE WHEN (intensity_actual IS NULL OR isnan(intensity_actual))
                   AND (intensity_forecast IS NULL OR isnan(intensity_forecast)) THEN 1 END) AS missing_count,
       count(CASE WHEN (intensity_actual IS NULL OR isnan(intensity_actual))
                   AND NOT isnan(intensity_forecast) THEN 1 END) / count(*) AS forecast_share
FROM silver_detail GROUP BY series_id, date
