SELECT later.run_id, later.dag_name, later.start_time, count(*) AS runs_in_progress
FROM run_log later
JOIN run_log earlier
  ON earlier.dag_name = later.dag_name
 AND (earlier.start_time, earlier.run_id) < (later.start_time, later.run_id)
 AND earlier.end_time > later.start_time
GROUP BY ALL
