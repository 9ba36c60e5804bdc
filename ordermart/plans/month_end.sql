-- A month-end script in Spark SQL: restate the daily metrics, then sum up each month.

TRUNCATE TABLE daily_sales_metrics;

INSERT INTO daily_sales_metrics BY NAME
SELECT order_date AS metric_date,
       try_cast(count(order_id) AS INT) AS total_orders,
       try_cast(sum(total_amount) AS DECIMAL(14, 2)) AS revenue,
       try_cast(try_divide(sum(total_amount), count(total_amount)) AS DECIMAL(10, 2))
           AS avg_order_value
FROM fact_orders
GROUP BY ALL;

CREATE TEMPORARY VIEW daily_activity (day, measure, quantity, revenue) AS
SELECT metric_date, 'orders', total_orders, revenue
FROM daily_sales_metrics
UNION ALL
SELECT metric_date, 'weekend_orders', total_orders, NULL
FROM daily_sales_metrics JOIN dim_date ON date_key = metric_date
WHERE is_weekend
UNION ALL
SELECT order_date, 'uncatalogued_rows', row_count, NULL
FROM (SELECT order_date, product_id, count(*) AS row_count FROM fact_orders GROUP BY ALL)
ANTI JOIN (SELECT DISTINCT product_id FROM dim_product) USING (product_id)
UNION ALL
SELECT first_seen_date, 'new_customers', 1, NULL
FROM (
    SELECT min(first_seen_date) AS first_seen_date
    FROM dim_customer
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
UNION ALL
SELECT CAST(start_time AS DATE), 'failed_runs', 1, NULL
FROM run_log
WHERE status <> 'success';

SELECT trunc(day, 'month') AS month_start,
       sum(if(measure = 'orders', quantity, 0)) AS total_orders,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(24, 2)) AS revenue,
       sum(if(measure = 'weekend_orders', quantity, 0)) AS weekend_orders,
       sum(if(measure = 'uncatalogued_rows', quantity, 0)) AS uncatalogued_rows,
       count_if(measure = 'new_customers') AS new_customers,
       count_if(measure = 'failed_runs') AS failed_runs,
       (SELECT count(*) FROM staging_orders) AS rows_in_staging
FROM daily_activity
GROUP BY 1
ORDER BY month_start NULLS LAST;
