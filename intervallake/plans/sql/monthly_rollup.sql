SELECT series_id, year, month, round(avg(intensity_value), 9) AS intensity_mean,
       max(intensity_value) AS intensity_max, count(intensity_value) AS interval_count,
       count(DISTINCT CASE WHEN intensity_value IS NOT NULL THEN date END) AS days
FROM silver_detail GROUP BY series_id, year, month
