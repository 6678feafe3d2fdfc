SELECT CAST(year(timezone('UTC', from_ts)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', from_ts)) AS INTEGER) AS month,
       count(*) AS new_rows, count(DISTINCT series_id) AS series
FROM bulk_appended GROUP BY 1, 2
