SELECT * FROM lake_orders ANTI JOIN order_uploads USING (partition_date)
UNION ALL
SELECT * EXCLUDE (uploaded_at)
FROM order_uploads SEMI JOIN current_files USING (partition_date, uploaded_at)
