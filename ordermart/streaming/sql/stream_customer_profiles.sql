SELECT customer_id,
       count(order_id) AS total_orders,
       sum(total_amount)::DECIMAL(22, 2) AS lifetime_value,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       first(country ORDER BY order_timestamp, order_id, country) AS first_country,
       if(total_orders > 1, 'repeat', 'one-time') AS customer_type
FROM valid_lake
WHERE customer_id IS NOT NULL
GROUP BY customer_id
