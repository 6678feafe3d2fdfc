SELECT date, round(avg(intensity_value), 9) AS intensity_mean, max(intensity_value) AS intensity_max,
       count(intensity_value) AS interval_count,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       TIMESTAMPTZ '2025-03-15 00:00:00+00' AS processed_ts
FROM silver_detail GROUP BY date
