SELECT product_id, sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM fact_orders
GROUP BY product_id
QUALIFY row_number() OVER (ORDER BY total_revenue DESC, product_id) <= 10
