SELECT series_id, region_id, batch_id, seq, from_ts, to_ts, intensity_actual, intensity_forecast,
       ingestion_ts, copies
FROM (SELECT *, count(*) OVER (PARTITION BY series_id, from_ts, to_ts) AS copies,
             row_number() OVER (PARTITION BY series_id, from_ts, to_ts
                                ORDER BY ingestion_ts, batch_id, seq, region_id NULLS FIRST,
                                         intensity_actual NULLS FIRST, intensity_forecast NULLS FIRST) AS rn
      FROM landed_typed) WHERE rn = 1
