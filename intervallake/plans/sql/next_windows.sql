SELECT series_id, mark, window_start, window_end,
       strftime(timezone('UTC', window_start), '%Y-%m-%dT%H:%M:%S+00:00') AS window_start_text,
       strftime(timezone('UTC', window_end), '%Y-%m-%dT%H:%M:%S+00:00') AS window_end_text
FROM (SELECT s.series_id, m.mark,
             coalesce(m.mark + INTERVAL 30 MINUTE,
                      TIMESTAMPTZ '2025-03-15 00:00:00+00' - INTERVAL 168 HOUR) AS window_start,
             TIMESTAMPTZ '2025-03-15 00:00:00+00' AS window_end
      FROM (SELECT series_id FROM stored_readings UNION SELECT series_id FROM api_responses) s
      LEFT JOIN (SELECT series_id, max(from_ts) AS mark FROM stored_readings GROUP BY series_id) m
        ON m.series_id = s.series_id)
WHERE window_start < window_end
