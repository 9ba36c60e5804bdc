SELECT order_date AS metric_date,
       count(order_id)::INT AS total_orders,
       try_cast(sum(total_amount) AS DECIMAL(14, 2)) AS revenue,
       try_cast(mean_cents(total_amount) AS DECIMAL(10, 2)) AS avg_order_value,
       count(source) > 0 AS touched
FROM (FROM fact_orders UNION ALL BY NAME FROM unbooked_orders WHERE source = 'staging')
GROUP BY order_date
