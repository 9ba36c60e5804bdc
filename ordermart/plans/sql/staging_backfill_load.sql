SELECT * FROM staging_orders WHERE NOT EXISTS (FROM backfill_days)
UNION ALL
SELECT * EXCLUDE (partition_date) FROM loadable_lake SEMI JOIN backfill_days USING (partition_date)
