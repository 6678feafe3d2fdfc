-- Logged attempts in attempt order, at most three per request.
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt, requested_at, response_id) AS rk,
         coalesce(status = 200 AND body IS NOT NULL AND json_valid(body), false) AS ok
  FROM api_responses) WHERE rk <= 3
