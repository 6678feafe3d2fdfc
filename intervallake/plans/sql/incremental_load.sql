SELECT n.series_id, n.region_id, n.from_ts, n.to_ts, n.intensity_actual, n.intensity_forecast,
       CAST(coalesce(m.max_seq, -1) + row_number() OVER (PARTITION BY n.series_id
              ORDER BY n.requested_at, n.response_id, n.position) AS BIGINT) AS seq,
       TIMESTAMPTZ '2025-03-15 00:00:00+00' AS ingestion_ts,
       CAST(timezone('UTC', n.from_ts) AS DATE) AS date_part
FROM (SELECT * FROM (
        SELECT r.*, row_number() OVER (PARTITION BY r.series_id, r.from_ts, r.to_ts
                                       ORDER BY r.requested_at, r.response_id, r.position) AS rn
        FROM clean_response_records r
        LEFT JOIN (SELECT series_id, max(from_ts) AS mark FROM stored_readings GROUP BY series_id) k
          ON k.series_id = r.series_id
        WHERE r.requested_at < TIMESTAMPTZ '2025-03-15 00:00:00+00'
          AND r.from_ts >= coalesce(k.mark + INTERVAL 30 MINUTE,
                                    TIMESTAMPTZ '2025-03-15 00:00:00+00' - INTERVAL 168 HOUR)
          AND r.from_ts < TIMESTAMPTZ '2025-03-15 00:00:00+00') f
      WHERE rn = 1
        AND NOT EXISTS (SELECT 1 FROM stored_readings s
                        WHERE s.series_id IS NOT DISTINCT FROM f.series_id
                          AND s.from_ts IS NOT DISTINCT FROM f.from_ts
                          AND s.to_ts IS NOT DISTINCT FROM f.to_ts)) n
LEFT JOIN (SELECT series_id, max(seq) AS max_seq FROM stored_readings GROUP BY series_id) m
  ON m.series_id = n.series_id
