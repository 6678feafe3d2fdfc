-- Each logical request under the three-attempt retry rule.
SELECT r.request_id, f.series_id, f.window_from, f.window_to, CAST(r.attempts AS INTEGER) AS attempts,
       r.succeeded, CASE WHEN r.succeeded THEN e.response_id END AS response_id,
       CASE WHEN r.succeeded THEN CAST(coalesce(json_array_length(e.body, '$.data'), 0) AS BIGINT) END AS record_count,
       e.status AS last_status, f.requested_at AS first_requested_at
FROM (SELECT request_id, coalesce(min(CASE WHEN ok THEN rk END), max(rk)) AS attempts,
             coalesce(bool_or(ok), false) AS succeeded
      FROM attempts_ranked GROUP BY request_id) r
JOIN attempts_ranked e ON e.request_id = r.request_id AND e.rk = r.attempts
JOIN attempts_ranked f ON f.request_id = r.request_id AND f.rk = 1
