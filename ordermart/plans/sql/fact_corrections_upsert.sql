WITH winners AS (
    SELECT order_id, customer_id, product_id, order_date, quantity, price, total_amount,
           payment_method
    FROM valid_orders
    WHERE source = 'upload' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY uploaded_at DESC, customer_id, product_id, order_date, quantity, price,
                 payment_method) = 1
)
SELECT *, 'kept' AS outcome FROM fact_orders ANTI JOIN winners USING (order_id)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN fact_orders USING (order_id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN fact_orders USING (order_id)
