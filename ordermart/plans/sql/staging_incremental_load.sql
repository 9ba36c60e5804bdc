SELECT * FROM staging_orders
UNION ALL
SELECT * EXCLUDE (partition_date) FROM loadable_lake SEMI JOIN pending_days USING (partition_date)
