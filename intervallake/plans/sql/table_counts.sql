SELECT 'bronze_intensity' AS table_name, count(*) AS row_count FROM stored_readings
UNION ALL SELECT 'intensity', count(*) FROM silver_detail
UNION ALL SELECT 'intensity_daily', count(*) FROM (SELECT DISTINCT series_id, date FROM silver_detail)
UNION ALL SELECT 'factors', count(*) FROM fuel_factors
UNION ALL SELECT 'silver_factors', count(*) FROM fuel_factors
