SELECT DISTINCT customer_id, country, order_date AS first_seen_date
FROM valid_staging ANTI JOIN dim_customer USING (customer_id)
