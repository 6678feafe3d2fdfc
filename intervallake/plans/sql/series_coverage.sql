SELECT b.series_id, b.first_from, b.last_from, b.distinct_intervals,
       CAST(CASE WHEN b.first_from IS NULL THEN 0
            ELSE floor((epoch_us(b.last_from) - epoch_us(b.first_from)) / 1800000000) + 1 - g.on_grid END
            AS BIGINT) AS missing_intervals,
       b.detail_rows, b.value_rows
FROM (SELECT series_id, min(from_ts) AS first_from, max(from_ts) AS last_from,
             count(DISTINCT from_ts) AS distinct_intervals, count(*) AS detail_rows,
             count(intensity_value) AS value_rows
      FROM silver_detail GROUP BY series_id) b
LEFT JOIN (SELECT d.series_id, count(DISTINCT d.from_ts) AS on_grid FROM silver_detail d
           JOIN (SELECT series_id, min(from_ts) AS first_from FROM silver_detail GROUP BY series_id) f
             ON f.series_id = d.series_id
           WHERE d.from_ts IS NOT NULL
             AND (epoch_us(d.from_ts) - epoch_us(f.first_from)) % 1800000000 = 0
           GROUP BY d.series_id) g ON g.series_id = b.series_id
