"""The named jobs and views, each a function of (spark, source folder, parameters)."""
