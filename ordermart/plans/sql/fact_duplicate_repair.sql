SELECT *, count(*) OVER (PARTITION BY order_id) AS copies
FROM fact_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_date, customer_id, product_id, quantity, price, total_amount, payment_method) = 1
