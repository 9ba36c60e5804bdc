SELECT order_date,
       count(DISTINCT customer_id) FILTER (is_new) AS new_customers,
       count(DISTINCT customer_id) FILTER (NOT is_new) AS returning_customers,
       coalesce(sum(total_amount) FILTER (is_new), 0)::DECIMAL(22, 2) AS new_revenue,
       coalesce(sum(total_amount) FILTER (NOT is_new), 0)::DECIMAL(22, 2) AS returning_revenue
FROM (SELECT *, order_date = min(order_date) OVER (PARTITION BY customer_id) AS is_new
      FROM customer_orders)
GROUP BY order_date
