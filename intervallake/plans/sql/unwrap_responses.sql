SELECT response_id, series_id, position,
       json_extract_string(r, '$.from') AS from_text, json_extract_string(r, '$.to') AS to_text,
       json_extract_string(r, '$.intensity.actual') AS intensity_actual,
       json_extract_string(r, '$.intensity.forecast') AS intensity_forecast,
       json_extract_string(r, '$.intensity.index') AS intensity_index
FROM response_records
