SELECT series_id, date, slot_start, slot_end, slot_mean
FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY slot_mean, slot_start) AS place
      FROM (SELECT a.series_id, a.date, a.from_ts AS slot_start, max(b.to_ts) AS slot_end,
                   round(avg(b.intensity_value), 9) AS slot_mean
            FROM (SELECT *, unnest(range(6)) AS step FROM silver_detail) a
            JOIN silver_detail b ON b.series_id = a.series_id
             AND epoch_us(b.from_ts) = epoch_us(a.from_ts) + a.step * 1800000000
            WHERE b.intensity_value IS NOT NULL AND epoch_us(b.to_ts) - epoch_us(b.from_ts) = 1800000000
              AND epoch_us(a.to_ts) - epoch_us(a.from_ts) = 1800000000
            GROUP BY a.series_id, a.date, a.from_ts HAVING count(*) = 6))
WHERE place = 1
