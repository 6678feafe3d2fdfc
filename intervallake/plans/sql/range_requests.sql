SELECT series_id, chunk, range_start, range_end,
       '/series/' || series_id || '/intensity/'
         || strftime(timezone('UTC', range_start), '%Y-%m-%dT%H:%M:%S+00:00') || '/'
         || strftime(timezone('UTC', range_end), '%Y-%m-%dT%H:%M:%S+00:00') AS request_path
FROM (SELECT series_id, CAST(i AS INTEGER) AS chunk,
             window_start + i * INTERVAL 24 HOUR AS range_start,
             least(window_start + (i + 1) * INTERVAL 24 HOUR, window_end) AS range_end
      FROM (SELECT *, unnest(generate_series(0, CAST(ceil((epoch_us(window_end) - epoch_us(window_start))
                                                     / 86400000000.0) AS BIGINT) - 1)) AS i
            FROM (SELECT s.series_id,
                         coalesce(m.mark + INTERVAL 30 MINUTE,
                                  TIMESTAMPTZ '2025-03-15 00:00:00+00' - INTERVAL 168 HOUR) AS window_start,
                         TIMESTAMPTZ '2025-03-15 00:00:00+00' AS window_end
                  FROM (SELECT series_id FROM stored_readings UNION SELECT series_id FROM api_responses) s
                  LEFT JOIN (SELECT series_id, max(from_ts) AS mark FROM stored_readings
                             GROUP BY series_id) m ON m.series_id = s.series_id)
            WHERE window_start < window_end))
