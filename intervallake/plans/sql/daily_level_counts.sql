SELECT date, intensity_level, count(*) AS count FROM silver_detail GROUP BY date, intensity_level
