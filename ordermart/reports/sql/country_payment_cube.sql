SELECT ['country_payment', 'country', 'payment', 'total'][grouping(country, payment_method) + 1]
           AS grain,
       country, payment_method,
       count(order_id) AS total_orders,
       count(DISTINCT customer_id) AS customers,
       sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM fact_orders LEFT JOIN known_customers USING (customer_id)
GROUP BY CUBE (country, payment_method)
HAVING count(*) > 0
