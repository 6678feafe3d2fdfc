SELECT * FROM bulk_appended
