WITH firsts AS (SELECT order_id, min(partition_date) AS first_day FROM lake_orders GROUP BY ALL)
SELECT partition_date, order_date, (partition_date - order_date)::INT AS days_late,
       count(*) AS row_count,
       count(*) FILTER (first_day < partition_date) AS resent_rows,
       sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM valid_lake LEFT JOIN firsts USING (order_id)
WHERE order_date <> partition_date
GROUP BY ALL
