WITH kept AS (
    FROM fact_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_date, customer_id, product_id, quantity, price, total_amount, payment_method
    ) = 1
),
dimension_keys (dimension, dimension_key) AS (
    SELECT 'customer', customer_id FROM kept UNION SELECT 'customer', customer_id FROM dim_customer
    UNION SELECT 'product', product_id FROM kept UNION SELECT 'product', product_id FROM dim_product
    UNION SELECT 'date', order_date::TEXT FROM kept
    UNION SELECT 'date', date_key::TEXT FROM dim_date
),
outcome AS (
    SELECT (SELECT count(*) FROM fact_orders) - count(*) AS quarantined_rows,
           (SELECT count(dimension_key) FROM dimension_keys) AS dimension_rows,
           if(bool_or(order_date = DATE '2026-01-12'), 'success', 'failed') AS status
    FROM kept
),
stored AS (
    SELECT order_date AS metric_date,
           count(*)::INT AS total_orders,
           try_cast(sum(total_amount) AS DECIMAL(14, 2)) AS revenue,
           try_cast(mean_cents(total_amount) AS DECIMAL(10, 2)) AS avg_order_value,
           'success' AS status
    FROM kept
    GROUP BY order_date
    UNION ALL
    SELECT *, 'failed' FROM daily_sales_metrics
)
SELECT * EXCLUDE (status), status FROM stored JOIN outcome USING (status)
