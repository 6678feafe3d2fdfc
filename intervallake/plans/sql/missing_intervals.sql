SELECT series_id, gap_start, next_start AS gap_end, missing_count FROM (
  SELECT series_id, from_ts + INTERVAL 30 MINUTE AS gap_start, next_start,
         CAST(ceil((epoch_us(next_start) - epoch_us(from_ts)) / 1800000000) - 1 AS BIGINT) AS missing_count
  FROM (
    SELECT series_id, from_ts, lead(from_ts) OVER (PARTITION BY series_id ORDER BY from_ts) AS next_start
    FROM (SELECT DISTINCT d.series_id, d.from_ts FROM silver_detail d
          JOIN (SELECT series_id, min(from_ts) AS first_from, max(from_ts) AS last_from FROM silver_detail GROUP BY series_id) f
            ON f.series_id = d.series_id
          WHERE d.from_ts IS NOT NULL
            AND (d.from_ts = f.last_from OR (epoch_us(d.from_ts) - epoch_us(f.first_from)) % 1800000000 = 0))
  ) WHERE epoch_us(next_start) - epoch_us(from_ts) > 1800000000
)
