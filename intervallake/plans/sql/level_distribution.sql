SELECT row_number() OVER (ORDER BY intensity_level COLLATE C) AS pos, intensity_level, count(*) AS count
FROM silver_detail GROUP BY intensity_level
