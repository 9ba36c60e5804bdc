WITH kept AS (
    FROM valid_lake
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY partition_date, order_timestamp, customer_id, product_id, price, quantity,
                 payment_method, country) = 1
)
SELECT order_date AS metric_date,
       count(*)::INT AS total_orders,
       try_cast(sum(total_amount) AS DECIMAL(14, 2)) AS revenue,
       try_cast(mean_cents(total_amount) AS DECIMAL(10, 2)) AS avg_order_value
FROM kept
WHERE EXISTS (FROM kept WHERE order_date IS NOT NULL)
GROUP BY order_date
