WITH spellings (column_name, spelling, is_known, total_amount) AS (
    SELECT 'customer_id', customer_id, false, total_amount FROM fact_orders
    UNION ALL SELECT 'product_id', product_id, false, total_amount FROM fact_orders
    UNION ALL SELECT 'customer_id', customer_id, true, NULL FROM dim_customer
    UNION ALL SELECT 'product_id', product_id, true, NULL FROM dim_product
),
tidied AS (
    SELECT *, lower(regexp_replace(spelling, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS tidy
    FROM spellings
),
known AS (
    SELECT column_name, tidy,
           list(spelling ORDER BY length(spelling), spelling <> lower(spelling), spelling) AS keys
    FROM tidied
    WHERE is_known
    GROUP BY ALL
)
SELECT column_name, spelling AS written_key, keys[1] AS likely_key, count(*) AS fact_rows,
       sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM tidied JOIN known USING (column_name, tidy)
WHERE NOT list_contains(keys, spelling)
GROUP BY ALL
