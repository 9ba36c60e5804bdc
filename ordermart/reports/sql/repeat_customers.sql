SELECT DISTINCT customer_id, count(*) OVER (PARTITION BY customer_id) AS orders
FROM fact_orders
QUALIFY orders > 1
