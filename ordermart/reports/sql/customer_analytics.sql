SELECT customer_id,
       count(order_id) AS total_orders,
       sum(total_amount)::DECIMAL(22, 2) AS lifetime_value,
       (mean_cents(total_amount))::DECIMAL(12, 2) AS avg_order_value,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       if(total_orders > 1, 'repeat', 'one-time') AS customer_type
FROM fact_orders
GROUP BY customer_id
