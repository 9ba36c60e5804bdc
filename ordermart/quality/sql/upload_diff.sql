WITH sides AS (
    SELECT partition_date, order_id, source,
           (customer_id, product_id, order_timestamp, price + 0, quantity, payment_method, country)
               AS content
    FROM raw_orders
    WHERE partition_date IN (SELECT partition_date FROM order_uploads)
    QUALIFY source = 'lake' OR uploaded_at = max(uploaded_at) OVER (PARTITION BY partition_date)
),
differing AS (
    SELECT partition_date, order_id,
           count(*) FILTER (source = 'lake') AS lake_rows,
           count(*) FILTER (source = 'upload') AS upload_rows
    FROM sides
    GROUP BY ALL
    HAVING list(content ORDER BY content) FILTER (source = 'lake')
           IS DISTINCT FROM list(content ORDER BY content) FILTER (source = 'upload')
)
SELECT partition_date, order_id,
       CASE 0 WHEN lake_rows THEN 'added' WHEN upload_rows THEN 'removed' ELSE 'changed' END
           AS change_type,
       lake_rows, upload_rows
FROM differing
