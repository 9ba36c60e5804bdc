WITH due AS (
    SELECT dag_name,
           unnest(generate_series(min(start_time)::DATE, (SELECT max(start_time) FROM run_log),
                                  INTERVAL 1 DAY))::DATE AS run_date
    FROM run_log
    GROUP BY dag_name
)
SELECT due.dag_name, run_date, count(run_id) AS attempts
FROM due LEFT JOIN run_log r ON r.dag_name = due.dag_name AND start_time::DATE = run_date
GROUP BY ALL
HAVING count(*) FILTER (status = 'success') = 0
