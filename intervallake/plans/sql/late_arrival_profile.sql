SELECT series_id, batch_id, count(*) AS first_records, round(min(delay), 9) AS min_delay,
       round(median(delay), 9) AS median_delay, round(max(delay), 9) AS max_delay
FROM (SELECT series_id, batch_id, (epoch_us(ingestion_ts) - epoch_us(to_ts)) / 60000000.0::DOUBLE AS delay,
             row_number() OVER (PARTITION BY series_id, from_ts, to_ts ORDER BY ingestion_ts, batch_id, seq) AS place
      FROM landed_typed WHERE from_ts IS NOT NULL AND to_ts IS NOT NULL)
WHERE place = 1 GROUP BY series_id, batch_id
