SELECT series_id, date, count(*) AS pairs, round(avg(d), 9) AS mean_error,
       round(avg(abs(d)), 9) AS mean_abs_error, max(abs(d)) AS max_abs_error
FROM (SELECT series_id, date,
             CASE WHEN NOT isnan(intensity_actual) THEN intensity_actual END
             - CASE WHEN NOT isnan(intensity_forecast) THEN intensity_forecast END AS d
      FROM silver_detail)
WHERE d IS NOT NULL GROUP BY series_id, date
