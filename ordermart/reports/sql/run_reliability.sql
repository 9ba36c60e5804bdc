WITH runs AS (
    SELECT *, status = 'success' AS succeeded,
           row_number() OVER (PARTITION BY dag_name ORDER BY start_time, run_id)
           - row_number() OVER (PARTITION BY dag_name, succeeded ORDER BY start_time, run_id)
               AS streak
    FROM run_log
)
SELECT dag_name,
       count(*) AS runs,
       count(*) FILTER (NOT succeeded) AS failed_runs,
       coalesce(max(streak_length) FILTER (NOT succeeded), 0) AS longest_failure_streak,
       coalesce(sum(rows_processed) FILTER (succeeded), 0)::BIGINT AS rows_processed,
       max(start_time) FILTER (succeeded) AS last_success,
       avg((epoch_us(end_time) - epoch_us(start_time)) / 1e6)
           FILTER (succeeded AND end_time >= start_time) AS avg_seconds
FROM (SELECT *, count(*) OVER (PARTITION BY dag_name, succeeded, streak) AS streak_length FROM runs)
GROUP BY dag_name
