SELECT series_id, from_ts, to_ts, stored_actual, stored_forecast, corrections,
       intensity_actual AS latest_actual, intensity_forecast AS latest_forecast
FROM (
  SELECT l.series_id, l.from_ts, l.to_ts, s.intensity_actual AS stored_actual,
         s.intensity_forecast AS stored_forecast, l.intensity_actual, l.intensity_forecast,
         count(*) OVER (PARTITION BY l.series_id, l.from_ts, l.to_ts) AS corrections,
         row_number() OVER (PARTITION BY l.series_id, l.from_ts, l.to_ts
                            ORDER BY l.ingestion_ts DESC, l.batch_id DESC, l.seq DESC,
                                     l.intensity_actual DESC NULLS LAST,
                                     l.intensity_forecast DESC NULLS LAST) AS rn
  FROM (SELECT * FROM landed_typed WHERE NOT bad_from AND NOT bad_to) l
  JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id, from_ts, to_ts
                                                  ORDER BY ingestion_ts, seq) AS rn
                       FROM stored_readings) WHERE rn = 1) s
    ON s.series_id IS NOT DISTINCT FROM l.series_id AND s.from_ts IS NOT DISTINCT FROM l.from_ts
   AND s.to_ts IS NOT DISTINCT FROM l.to_ts
  WHERE l.intensity_actual IS DISTINCT FROM s.intensity_actual
     OR l.intensity_forecast IS DISTINCT FROM s.intensity_forecast)
WHERE rn = 1
