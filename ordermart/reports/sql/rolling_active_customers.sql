WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM customer_orders
)
SELECT day AS metric_date,
       count(DISTINCT customer_id) FILTER (order_date = day) AS active_1d,
       count(DISTINCT customer_id) FILTER (order_date > day - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_28d
FROM days LEFT JOIN customer_orders ON order_date BETWEEN day - 27 AND day
GROUP BY day
