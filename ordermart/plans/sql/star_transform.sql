SELECT *, rows_before + rows_inserted AS rows_after
FROM (
    SELECT 'dim_customer', (SELECT count(*) FROM dim_customer), count(DISTINCT customer_id)
    FROM valid_staging ANTI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'dim_product', (SELECT count(*) FROM dim_product), count(DISTINCT product_id)
    FROM valid_staging ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'dim_date', (SELECT count(*) FROM dim_date), count(DISTINCT order_date)
    FROM valid_staging ANTI JOIN dim_date ON date_key = order_date
    UNION ALL
    SELECT 'fact_orders', (SELECT count(*) FROM fact_orders), count(*)
    FROM valid_staging ANTI JOIN fact_orders USING (order_id)
) AS counts (table_name, rows_before, rows_inserted)
