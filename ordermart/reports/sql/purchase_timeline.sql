SELECT customer_id, order_date,
       (row_number() OVER life)::INT AS visit_no,
       (order_date - lag(order_date) OVER life)::INT AS days_since_previous,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue,
       (sum(revenue) OVER life)::DECIMAL(24, 2) AS value_to_date
FROM customer_orders
GROUP BY customer_id, order_date
WINDOW life AS (PARTITION BY customer_id ORDER BY order_date)
