SELECT order_id, customer_id, product_id, order_date, quantity, price, total_amount,
       payment_method, batch_no
FROM (
    SELECT *, 1 AS batch_no FROM valid_lake WHERE partition_date <= DATE '2026-01-31'
    UNION ALL SELECT *, 2 FROM valid_lake WHERE partition_date >= DATE '2026-01-20'
    UNION ALL SELECT *, 3 FROM valid_lake
)
QUALIFY order_id IS NULL OR batch_no = min(batch_no) OVER (PARTITION BY order_id)
