SELECT * FROM run_log ORDER BY start_time DESC, run_id LIMIT 10
