SELECT product_id,
       count(order_id) AS total_orders,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
       (mean_cents(total_amount))::DECIMAL(12, 2) AS avg_order_value,
       sum(quantity)::BIGINT AS units_sold
FROM fact_orders
GROUP BY product_id
QUALIFY row_number() OVER (ORDER BY total_revenue DESC, product_id) <= 20
