SELECT * FROM dim_customer
UNION ALL
SELECT customer_id, country, order_date
FROM valid_staging ANTI JOIN dim_customer USING (customer_id)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_timestamp, order_id, country) = 1
