WITH deliveries AS (
    SELECT *, reason IS NULL AS is_valid,
           min(partition_date) FILTER (reason IS NULL) OVER (PARTITION BY order_id) AS first_day
    FROM checked_lake
)
SELECT partition_date,
       count(*) AS row_count,
       count(reason) AS invalid_rows,
       count(*) FILTER (is_valid AND order_id IS NULL) AS null_ids,
       count(order_id) FILTER (is_valid)
       - count(DISTINCT order_id) FILTER (first_day = partition_date) AS repeated_rows,
       count(*) FILTER (is_valid AND total_amount <= 0) AS non_positive,
       invalid_rows = 0 AND null_ids = 0 AND repeated_rows = 0 AS passed
FROM deliveries
GROUP BY partition_date
