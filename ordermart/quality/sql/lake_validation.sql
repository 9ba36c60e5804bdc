SELECT order_id, customer_id, product_id, order_timestamp, raw_price AS price, quantity,
       payment_method, country, partition_date, reason, loadable
FROM checked_lake
WHERE reason IS NOT NULL
