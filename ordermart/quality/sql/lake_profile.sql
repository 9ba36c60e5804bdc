WITH cells (partition_date, column_name, value, documented) AS (
    SELECT partition_date, 'order_id', order_id,
           regexp_replace(order_id, '[0-9a-f]', '0', 'g') = '00000000-0000-0000-0000-000000000000'
    FROM lake_orders
    UNION ALL
    SELECT partition_date, 'customer_id', customer_id, customer_id SIMILAR TO 'cust_\d{5,}'
    FROM lake_orders
    UNION ALL
    SELECT partition_date, 'product_id', product_id, product_id SIMILAR TO 'prod_\d{4,}'
    FROM lake_orders
    UNION ALL
    SELECT partition_date, 'order_timestamp', order_timestamp, order_time IS NOT NULL
    FROM checked_lake
    UNION ALL
    SELECT partition_date, 'price', if(price = 0 OR isnan(price), abs(price), price)::VARCHAR,
           price BETWEEN 5 AND 500
    FROM lake_orders
    UNION ALL
    SELECT partition_date, 'quantity', quantity::VARCHAR, quantity BETWEEN 1 AND 10
    FROM lake_orders
    UNION ALL
    SELECT partition_date, 'payment_method', payment_method,
           payment_method IN ('credit_card', 'paypal', 'debit_card', 'stripe', 'apple_pay')
    FROM lake_orders
    UNION ALL
    SELECT partition_date, 'country', country,
           country IN ('US', 'UK', 'CA', 'DE', 'FR', 'AU', 'IN', 'BR', 'SG', 'MX')
    FROM lake_orders
)
SELECT partition_date, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       count(value) FILTER (NOT documented) AS off_domain
FROM cells
GROUP BY ALL
