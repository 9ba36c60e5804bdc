WITH
-- Terms shared by the SQL beside the queries: which orders are loadable or valid, and their forms.
raw_orders AS (
    SELECT 'lake' AS source, * FROM lake_orders
    UNION ALL BY NAME
    SELECT 'upload' AS source, * FROM order_uploads
    UNION ALL BY NAME
    SELECT 'staging' AS source, * REPLACE (price::DOUBLE AS price) FROM staging_orders
),
typed_orders AS (
    SELECT * REPLACE (try_cast(round(try_cast(price::VARCHAR AS DECIMAL(38, 25)), 2)
                               AS DECIMAL(10, 2)) AS price),
           raw_orders.price AS raw_price,
           CASE WHEN regexp_full_match(order_timestamp,
                                       '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND order_timestamp >= '0001'
                THEN try_cast(order_timestamp AS TIMESTAMP) END AS order_time
    FROM raw_orders
),
checked_orders AS (
    SELECT *,
           order_time::DATE AS order_date,
           try_cast(price::DECIMAL(38, 2) * try_cast(quantity AS INT) AS DECIMAL(12, 2))
               AS total_amount,
           CASE WHEN length(order_id) > 64 OR length(country) > 8
                     OR greatest(length(customer_id), length(product_id),
                                 length(order_timestamp), length(payment_method)) > 32
                    THEN 'text_too_long'
                WHEN raw_price IS NOT NULL AND price IS NULL THEN 'bad_price'
                WHEN quantity NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_quantity'
                WHEN order_timestamp IS NOT NULL AND order_time IS NULL THEN 'bad_timestamp'
                WHEN price IS NOT NULL AND quantity IS NOT NULL AND total_amount IS NULL
                    THEN 'amount_overflow'
           END AS reason,
           coalesce(reason IN ('bad_timestamp', 'amount_overflow'), true) AS loadable
    FROM typed_orders
),
valid_orders AS (
    SELECT * REPLACE (try_cast(quantity AS INT) AS quantity)
    FROM checked_orders
    WHERE reason IS NULL
),
checked_lake AS (FROM checked_orders WHERE source = 'lake'),
valid_lake AS (FROM valid_orders WHERE source = 'lake'),
valid_staging AS (FROM valid_orders WHERE source = 'staging'),
loadable_lake AS (
    SELECT order_id, customer_id, product_id, order_timestamp, price,
           try_cast(quantity AS INT) AS quantity, payment_method, country, partition_date
    FROM checked_lake
    WHERE loadable
),
-- Valid rows of any source that the fact would take, in the fact's form.
unbooked_orders AS (
    SELECT order_id, customer_id, product_id, order_date, quantity, price, total_amount,
           payment_method, source, partition_date, uploaded_at
    FROM valid_orders ANTI JOIN fact_orders USING (order_id)
),
-- The lake once each day's latest upload has replaced it.
current_files AS (
    SELECT partition_date, max(uploaded_at) AS uploaded_at
    FROM raw_orders
    WHERE source <> 'staging'
    GROUP BY ALL
),
staging_mark AS (SELECT max(order_date) AS watermark FROM checked_orders WHERE source = 'staging'),
pending_days AS (
    SELECT DISTINCT partition_date
    FROM lake_orders
    WHERE coalesce(partition_date > (FROM staging_mark), true)
),
-- The default backfill range, or no day at all if the lake lacks one of them.
backfill_days AS (
    SELECT partition_date
    FROM lake_orders
    WHERE partition_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-05'
    GROUP BY partition_date
    QUALIFY count(*) OVER () = 5
),
fact_after_daily_run AS (
    FROM fact_orders
    UNION ALL
    SELECT * EXCLUDE (source, partition_date, uploaded_at)
    FROM unbooked_orders
    WHERE source = 'staging' OR (source = 'lake' AND partition_date IN (FROM pending_days))
),
fact_metrics AS (
    SELECT order_date AS metric_date,
           count(order_id)::INT AS total_orders,
           try_cast(sum(total_amount) AS DECIMAL(14, 2)) AS revenue,
           try_cast(mean_cents(total_amount) AS DECIMAL(10, 2)) AS avg_order_value
    FROM fact_orders
    GROUP BY order_date
),
known_customers AS (
    FROM dim_customer
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY first_seen_date, country) = 1
),
known_products AS (SELECT product_id, min(avg_price) AS avg_price FROM dim_product GROUP BY ALL),
customer_orders AS (FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
purchases AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM fact_orders
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY customer_id, product_id
),
product_pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
           a.buyers AS buyers_a, b.buyers AS buyers_b
    FROM purchases a
    JOIN purchases b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 5
)
