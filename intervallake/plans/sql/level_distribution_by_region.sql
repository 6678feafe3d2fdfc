SELECT region_id, intensity_level, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY region_id) AS share
FROM silver_detail GROUP BY region_id, intensity_level
