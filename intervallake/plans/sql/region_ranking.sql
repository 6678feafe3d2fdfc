SELECT rank() OVER (ORDER BY m.intensity_mean) AS rank, m.region_id, r.code, r.name,
       m.intensity_mean, m.interval_count
FROM (SELECT region_id, round(avg(intensity_value), 9) AS intensity_mean,
             count(intensity_value) AS interval_count
      FROM silver_detail GROUP BY region_id HAVING count(intensity_value) > 0) m
LEFT JOIN regions r ON r.region_id = m.region_id
