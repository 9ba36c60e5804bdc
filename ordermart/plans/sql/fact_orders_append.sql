SELECT * EXCLUDE (source, partition_date, uploaded_at) FROM unbooked_orders WHERE source = 'staging'
