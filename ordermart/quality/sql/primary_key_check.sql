WITH table_keys (table_name, keys) AS (
    SELECT 'dim_customer', list(customer_id) FROM dim_customer
    UNION ALL SELECT 'dim_product', list(product_id) FROM dim_product
    UNION ALL SELECT 'dim_date', list(date_key::VARCHAR) FROM dim_date
    UNION ALL SELECT 'fact_orders', list(order_id) FROM fact_orders
    UNION ALL SELECT 'run_log', list(run_id) FROM run_log
),
counts AS (
    SELECT table_name, key, count(*) AS copies
    FROM (SELECT table_name, unnest(keys) AS key FROM table_keys)
    GROUP BY ALL
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
       count(key) FILTER (copies > 1) AS repeated_keys,
       row_count - null_keys - count(key) AS surplus_rows,
       null_keys = 0 AND repeated_keys = 0 AS passed
FROM table_keys LEFT JOIN counts USING (table_name)
GROUP BY table_name
