SELECT order_date AS metric_date,
       count(order_id)::INT AS total_orders,
       try_cast(sum(total_amount) AS DECIMAL(14, 2)) AS revenue,
       try_cast(mean_cents(total_amount) AS DECIMAL(10, 2)) AS avg_order_value
FROM valid_lake
GROUP BY order_date
