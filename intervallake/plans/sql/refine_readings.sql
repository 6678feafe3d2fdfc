SELECT * FROM silver_detail
