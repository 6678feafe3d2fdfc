-- Rows a bulk load of interval_readings appends to stored_readings.
SELECT n.series_id, n.region_id, n.from_ts, n.to_ts, n.intensity_actual, n.intensity_forecast,
       CAST(coalesce(b.max_seq, -1) + row_number() OVER (PARTITION BY n.series_id
              ORDER BY n.ingestion_ts, n.batch_id, n.seq, n.from_ts NULLS FIRST,
                       n.to_ts NULLS FIRST) AS BIGINT) AS seq,
       n.ingestion_ts, CAST(timezone('UTC', n.from_ts) AS DATE) AS date_part
FROM (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, from_ts, to_ts
                                     ORDER BY ingestion_ts, batch_id, seq, region_id NULLS FIRST,
                                              intensity_actual NULLS FIRST, intensity_forecast NULLS FIRST) AS rn
        FROM landed_typed WHERE NOT bad_from AND NOT bad_to) d
      WHERE rn = 1
        AND NOT EXISTS (SELECT 1 FROM stored_readings s
                        WHERE s.series_id IS NOT DISTINCT FROM d.series_id
                          AND s.from_ts IS NOT DISTINCT FROM d.from_ts
                          AND s.to_ts IS NOT DISTINCT FROM d.to_ts)) n
LEFT JOIN (SELECT series_id, max(seq) AS max_seq FROM stored_readings GROUP BY series_id) b
  ON b.series_id = n.series_id
