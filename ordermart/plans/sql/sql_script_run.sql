SELECT date_trunc('month', day)::DATE AS month_start,
       count(order_id) AS total_orders,
       coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue,
       count(order_id) FILTER (is_weekend) AS weekend_orders,
       count(uncatalogued) AS uncatalogued_rows,
       count(customer_id) AS new_customers,
       count(run_id) AS failed_runs,
       (SELECT count(*) FROM staging_orders) AS rows_in_staging
FROM (
    SELECT order_date AS day, order_id, is_weekend
    FROM fact_orders LEFT JOIN dim_date ON date_key = order_date
    UNION ALL BY NAME
    SELECT metric_date AS day, revenue FROM fact_metrics
    UNION ALL BY NAME
    SELECT order_date AS day, true AS uncatalogued
    FROM fact_orders ANTI JOIN dim_product USING (product_id)
    UNION ALL BY NAME
    SELECT first_seen_date AS day, customer_id FROM known_customers
    UNION ALL BY NAME
    SELECT start_time::DATE AS day, run_id FROM run_log WHERE status <> 'success'
)
GROUP BY month_start
