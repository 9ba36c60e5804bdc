-- This script succeeds, so both of its writes take effect.
TRUNCATE TABLE daily_sales_metrics;

INSERT INTO daily_sales_metrics BY NAME
SELECT order_date AS metric_date,
       try_cast(count(order_id) AS INT) AS total_orders,
       try_cast(sum(total_amount) AS DECIMAL(14, 2)) AS revenue,
       try_cast(try_divide(sum(total_amount), count(total_amount)) AS DECIMAL(10, 2))
           AS avg_order_value
FROM fact_orders
GROUP BY ALL;
