SELECT CAST(timezone('UTC', from_ts) AS DATE) AS date, count(*) AS revised_keys,
       count(kept + latest) AS compared_keys, count(*) FILTER (WHERE kept <> latest) AS changed_keys,
       round(avg(kept) FILTER (WHERE latest IS NOT NULL), 9) AS mean_kept,
       round(avg(latest) FILTER (WHERE kept IS NOT NULL), 9) AS mean_last,
       round(avg(abs(latest - kept)), 9) AS mean_abs_difference, max(abs(latest - kept)) AS max_abs_difference,
       count(*) FILTER (WHERE first_actual IS NULL AND last_actual IS NOT NULL) AS lost_actuals
FROM (SELECT *, coalesce(first_actual, first_forecast) AS kept, coalesce(last_actual, last_forecast) AS latest
      FROM (
SELECT series_id, from_ts, to_ts, count(DISTINCT response_id) AS responses,
       count(DISTINCT (intensity_actual, intensity_forecast)) AS pairs,
       arg_min_null(intensity_actual, (requested_at, response_id, position)) AS first_actual,
       arg_min_null(intensity_forecast, (requested_at, response_id, position)) AS first_forecast,
       arg_max_null(intensity_actual, (requested_at, response_id, position)) AS last_actual,
       arg_max_null(intensity_forecast, (requested_at, response_id, position)) AS last_forecast
FROM typed_response_records GROUP BY series_id, from_ts, to_ts
HAVING count(DISTINCT (intensity_actual, intensity_forecast)) > 1
))
GROUP BY 1
