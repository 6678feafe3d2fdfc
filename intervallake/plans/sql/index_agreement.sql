SELECT region_id, count(*) AS labelled, count(CASE WHEN label = level THEN 1 END) AS agreeing,
       count(CASE WHEN label = level THEN 1 END) / count(*) AS share
FROM (SELECT region_id, label,
             CASE WHEN v <= 100 THEN 'low' WHEN v <= 200 THEN 'moderate' WHEN v <= 300 THEN 'high'
                  ELSE 'very high' END AS level, v
      FROM (SELECT *, coalesce(intensity_actual, intensity_forecast) AS v,
                   row_number() OVER (PARTITION BY series_id, from_ts, to_ts
                                      ORDER BY ingestion_ts, batch_id, seq, region_id NULLS FIRST,
                                               intensity_actual NULLS FIRST, intensity_forecast NULLS FIRST,
                                               label NULLS FIRST) AS rn
            FROM (SELECT series_id, region_id, batch_id, seq, ingestion_ts,
                         @TS(interval_from) AS from_ts, @TS(interval_to) AS to_ts,
                         @NUM(intensity_actual) AS intensity_actual,
                         @NUM(intensity_forecast) AS intensity_forecast,
                         regexp_replace(lower(intensity_index), '^[\s\pZ\x0B\x{85}]+|[\s\pZ\x0B\x{85}]+$', '', 'g') AS label
                  FROM interval_readings))
      WHERE rn = 1)
WHERE label IS NOT NULL AND v IS NOT NULL
GROUP BY region_id
