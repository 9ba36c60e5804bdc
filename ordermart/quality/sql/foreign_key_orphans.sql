SELECT column_name, missing_key, count(*) AS fact_rows,
       sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM (
    SELECT 'customer_id' AS column_name, customer_id AS missing_key, total_amount
    FROM fact_orders ANTI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'product_id', product_id, total_amount
    FROM fact_orders ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'order_date', order_date::VARCHAR, total_amount
    FROM fact_orders ANTI JOIN dim_date ON date_key = order_date
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
