SELECT * FROM fact_after_daily_run
