WITH orders AS (
    SELECT DISTINCT order_id, customer_id, product_id, price, quantity, order_time FROM valid_lake
)
SELECT *,
       lag(order_id) OVER purchase AS previous_order_id,
       try_cast(date_diff('second', lag(order_time) OVER purchase, order_time) AS INT)
           AS gap_seconds
FROM orders
WHERE COLUMNS(*) IS NOT NULL
WINDOW purchase AS (
    PARTITION BY customer_id, product_id, price, quantity ORDER BY order_time, order_id)
QUALIFY previous_order_id <> order_id AND gap_seconds <= 60
