-- Reading records of usable responses (status 200, JSON body with a data list), as text.
SELECT response_id, request_id, series_id, region_id, requested_at,
       CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS r
FROM (SELECT *, CAST(json_extract(body, '$.data[*]') AS JSON[]) AS items FROM api_responses
      WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
        AND json_type(body, '$.data') = 'ARRAY')
