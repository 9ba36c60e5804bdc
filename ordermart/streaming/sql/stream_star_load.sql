SELECT order_id, customer_id, product_id, order_date, quantity, price, total_amount, payment_method
FROM valid_lake ANTI JOIN fact_orders USING (order_id)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY partition_date, order_timestamp, customer_id, product_id, price, quantity,
             payment_method) = 1
