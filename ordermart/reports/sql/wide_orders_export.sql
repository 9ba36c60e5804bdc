SELECT f.*, country, first_seen_date, avg_price, d.* EXCLUDE (date_key)
FROM fact_orders f
LEFT JOIN known_customers USING (customer_id)
LEFT JOIN known_products USING (product_id)
LEFT JOIN dim_date d ON date_key = order_date
