SELECT l.series_id, l.batch_id, l.seq, l.from_ts, l.ingestion_ts, m.mark AS mark_at_arrival,
       CAST(floor((epoch_us(m.mark) - epoch_us(l.from_ts)) / 60000000) AS BIGINT) AS behind_minutes
FROM (SELECT * FROM landed_typed WHERE NOT bad_from AND NOT bad_to AND from_ts IS NOT NULL) l
JOIN (SELECT a.series_id, a.ingestion_ts,
             greatest(max(e.from_ts), any_value(s.mx)) AS mark
      FROM (SELECT DISTINCT series_id, ingestion_ts FROM landed_typed
            WHERE NOT bad_from AND NOT bad_to AND from_ts IS NOT NULL) a
      LEFT JOIN (SELECT * FROM landed_typed WHERE NOT bad_from AND NOT bad_to AND from_ts IS NOT NULL) e
        ON e.series_id = a.series_id AND e.ingestion_ts < a.ingestion_ts
      LEFT JOIN (SELECT series_id, max(from_ts) AS mx FROM stored_readings GROUP BY series_id) s
        ON s.series_id = a.series_id
      GROUP BY a.series_id, a.ingestion_ts) m
  ON m.series_id = l.series_id AND m.ingestion_ts = l.ingestion_ts
WHERE l.from_ts < m.mark
