SELECT order_id, product_id, order_timestamp, price, avg_price AS reference_price
FROM valid_lake JOIN known_products USING (product_id)
WHERE avg_price > 0 AND (price > 3 * avg_price OR 3 * price < avg_price)
