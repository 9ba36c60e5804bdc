WITH held (table_name, customer_id, total_amount) AS (
    SELECT 'fact_orders', customer_id, total_amount FROM fact_orders
    UNION ALL SELECT 'lake_orders', customer_id, NULL FROM lake_orders
    UNION ALL SELECT 'order_uploads', customer_id, NULL FROM order_uploads
    UNION ALL SELECT 'staging_orders', customer_id, NULL FROM staging_orders
    UNION ALL SELECT 'dim_customer', customer_id, NULL
              FROM dim_customer ANTI JOIN erasure_requests USING (customer_id)
),
blanked AS (
    SELECT table_name, total_amount,
           if(customer_id IN (SELECT customer_id FROM erasure_requests), NULL, customer_id)
               AS customer_id
    FROM held
)
SELECT table_name, customer_id, count(*) AS row_count, sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM blanked
GROUP BY ALL
