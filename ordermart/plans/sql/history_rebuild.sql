WITH booked AS (
    FROM valid_lake
    QUALIFY order_id IS NULL OR partition_date = min(partition_date) OVER (PARTITION BY order_id)
),
products AS (
    SELECT product_id, (mean_cents(price))::DECIMAL(10, 2) AS avg_price
    FROM (FROM valid_lake
          QUALIFY partition_date = min(partition_date) OVER (PARTITION BY product_id))
    GROUP BY product_id
),
customers AS (
    SELECT customer_id, country AS first_country
    FROM valid_lake
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY partition_date, order_timestamp, order_id, country) = 1
)
SELECT order_id, customer_id, product_id, order_date, quantity, price, total_amount,
       payment_method, partition_date, avg_price, first_country
FROM booked LEFT JOIN products USING (product_id) LEFT JOIN customers USING (customer_id)
