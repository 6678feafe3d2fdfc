SELECT row_number() OVER (ORDER BY date ASC NULLS LAST) AS pos, date, intensity_mean
FROM (SELECT date, round(avg(intensity_value), 9) AS intensity_mean FROM silver_detail GROUP BY date)
