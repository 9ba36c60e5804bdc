SELECT * FROM daily_sales_metrics ORDER BY metric_date
