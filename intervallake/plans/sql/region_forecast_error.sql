SELECT *, rank() OVER (PARTITION BY region_id ORDER BY mean_abs_error DESC) AS miss_rank
FROM (SELECT region_id, hour, count(*) AS pairs, round(avg(d), 9) AS mean_error,
             round(avg(abs(d)), 9) AS mean_abs_error, max(abs(d)) AS max_abs_error
      FROM (SELECT region_id, hour, intensity_actual - intensity_forecast AS d FROM silver_detail
            WHERE from_ts IS NOT NULL AND isfinite(intensity_actual) AND isfinite(intensity_forecast))
      GROUP BY region_id, hour)
