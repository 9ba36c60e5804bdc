SELECT customer_id, any_value(country) AS country, min(seen) AS first_seen_date,
       count(*) FILTER (in_dimension) AS rows_before
FROM (
    SELECT customer_id, first_seen_date AS seen, true AS in_dimension FROM dim_customer
    UNION ALL
    SELECT customer_id, order_date, false FROM fact_orders
)
LEFT JOIN known_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
