SELECT response_id, request_id, status, reason FROM (
  SELECT response_id, request_id, status,
         CASE WHEN status IS NULL THEN 'transport'
              WHEN status <> 200 THEN 'status'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'corrupt'
              WHEN json_type(body, '$.data') IS NULL OR json_type(body, '$.data') = 'NULL' THEN 'no_data'
         END AS reason
  FROM api_responses)
WHERE reason IS NOT NULL
