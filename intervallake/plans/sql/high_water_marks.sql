SELECT series_id, max(from_ts) AS mark, count(*) AS stored_rows FROM stored_readings GROUP BY series_id
