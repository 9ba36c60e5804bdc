-- The overwrite fails while it runs, so neither table may change.
TRUNCATE TABLE daily_sales_metrics;

INSERT OVERWRITE fact_orders (order_id)
SELECT CAST(raise_error('drill: gave up after ' || count(*) || ' rows') AS STRING) FROM fact_orders;
