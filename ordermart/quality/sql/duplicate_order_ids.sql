SELECT DISTINCT order_id, count(*) OVER (PARTITION BY order_id) AS occurrences
FROM fact_orders
QUALIFY occurrences > 1
