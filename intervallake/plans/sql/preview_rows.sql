SELECT row_number() OVER (ORDER BY series_id ASC NULLS LAST, from_ts ASC NULLS LAST, to_ts ASC NULLS LAST) AS pos,
       series_id, from_ts, to_ts, intensity_value, intensity_level
FROM (SELECT * FROM silver_detail
      ORDER BY series_id ASC NULLS LAST, from_ts ASC NULLS LAST, to_ts ASC NULLS LAST LIMIT 5)
