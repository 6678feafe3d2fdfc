SELECT region_id, count(intensity_value) AS value_count, round(avg(intensity_value), 9) AS mean,
       round(stddev_samp(intensity_value), 9) AS std, min(intensity_value) AS min,
       round(quantile_cont(intensity_value, 0.25), 9) AS q25,
       round(quantile_cont(intensity_value, 0.5), 9) AS q50,
       round(quantile_cont(intensity_value, 0.75), 9) AS q75, max(intensity_value) AS max
FROM silver_detail GROUP BY region_id
