SELECT order_id, product_id, order_date, price,
       (median(price::DOUBLE) OVER (PARTITION BY product_id))::DECIMAL(11, 3) AS median_price
FROM fact_orders
WHERE product_id IS NOT NULL AND price > 0
QUALIFY price > 3 * median_price OR 3 * price < median_price
