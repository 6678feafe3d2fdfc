-- Response records typed by the lenient rules.
SELECT response_id, request_id, series_id, region_id, requested_at, position,
       json_extract_string(r, '$.from') AS from_text, json_extract_string(r, '$.to') AS to_text,
       @TS(from_text) AS from_ts, @TS(to_text) AS to_ts,
       @NUM(actual_text) AS intensity_actual, @NUM(forecast_text) AS intensity_forecast,
       json_extract_string(r, '$.intensity.index') AS intensity_index
FROM (SELECT *, json_extract_string(r, '$.from') AS from_text, json_extract_string(r, '$.to') AS to_text,
             json_extract_string(r, '$.intensity.actual') AS actual_text,
             json_extract_string(r, '$.intensity.forecast') AS forecast_text
      FROM response_records)
