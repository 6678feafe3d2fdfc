SELECT series_id, from_ts, to_ts, count(DISTINCT response_id) AS responses,
       count(DISTINCT (intensity_actual, intensity_forecast)) AS pairs,
       arg_min_null(intensity_actual, (requested_at, response_id, position)) AS first_actual,
       arg_min_null(intensity_forecast, (requested_at, response_id, position)) AS first_forecast,
       arg_max_null(intensity_actual, (requested_at, response_id, position)) AS last_actual,
       arg_max_null(intensity_forecast, (requested_at, response_id, position)) AS last_forecast
FROM typed_response_records GROUP BY series_id, from_ts, to_ts
HAVING count(DISTINCT (intensity_actual, intensity_forecast)) > 1
