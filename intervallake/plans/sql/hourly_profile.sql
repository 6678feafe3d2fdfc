SELECT region_id, hour, round(avg(intensity_value), 9) AS intensity_mean,
       count(intensity_value) AS interval_count
FROM silver_detail WHERE from_ts IS NOT NULL GROUP BY region_id, hour
