SELECT 'staging_orders' AS table_name, count(*) AS row_count FROM loadable_lake
UNION ALL SELECT 'fact_orders', count(*) FROM valid_lake
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id) FROM valid_lake
UNION ALL SELECT 'dim_product', count(DISTINCT product_id) FROM valid_lake
UNION ALL SELECT 'dim_date', count(DISTINCT order_date) FROM valid_lake
UNION ALL SELECT 'run_log', 1
UNION ALL
SELECT 'daily_sales_metrics',
       if(count(DISTINCT order_id) = count(*) AND bool_or(order_date = DATE '2026-03-01'),
          count(DISTINCT [order_date]), 0)
FROM valid_lake
