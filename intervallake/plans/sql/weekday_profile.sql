SELECT region_id, weekday, CAST(isodow(timezone('UTC', from_ts)) AS INTEGER) AS day_number,
       round(avg(intensity_value), 9) AS intensity_mean, count(intensity_value) AS interval_count
FROM silver_detail WHERE from_ts IS NOT NULL GROUP BY region_id, weekday, day_number
