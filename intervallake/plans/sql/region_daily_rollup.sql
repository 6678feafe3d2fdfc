SELECT d.region_id, r.code, r.name, d.date, d.intensity_mean, d.intensity_max, d.interval_count
FROM (SELECT region_id, date, round(avg(intensity_value), 9) AS intensity_mean,
             max(intensity_value) AS intensity_max, count(intensity_value) AS interval_count
      FROM silver_detail GROUP BY region_id, date) d
LEFT JOIN regions r ON r.region_id = d.region_id
