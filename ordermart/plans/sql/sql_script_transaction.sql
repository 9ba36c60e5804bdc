WITH tables (table_name, first_script, last_script, row_count, revenue) AS (
    SELECT 'fact_orders', 1, 4, count(*), sum(total_amount) FROM fact_orders
    UNION ALL
    SELECT 'dim_customer', 1, 4, count(*), NULL FROM dim_customer
    UNION ALL
    SELECT 'daily_sales_metrics', 1, 3, count(*), sum(revenue) FROM daily_sales_metrics
    UNION ALL
    SELECT 'daily_sales_metrics', 4, 4, count(*), sum(revenue) FROM fact_metrics
)
SELECT script_no::INT AS script_no, table_name, if(script_no = 4, 'success', 'failed') AS status,
       row_count, revenue::DECIMAL(24, 2) AS revenue
FROM range(1, 5) scripts (script_no)
JOIN tables ON script_no BETWEEN first_script AND last_script
