SELECT request_id, series_id, window_from, window_to, attempts, succeeded, response_id,
       record_count, last_status
FROM request_outcomes
