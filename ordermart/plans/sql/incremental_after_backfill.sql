WITH moved_mark AS (
    SELECT if(EXISTS (FROM backfill_days), max(order_date), (FROM staging_mark))
    FROM checked_lake SEMI JOIN backfill_days USING (partition_date)
    WHERE loadable
)
SELECT * FROM staging_orders WHERE NOT EXISTS (FROM backfill_days)
UNION ALL
SELECT * EXCLUDE (partition_date) FROM loadable_lake SEMI JOIN backfill_days USING (partition_date)
UNION ALL
SELECT * EXCLUDE (partition_date)
FROM loadable_lake
WHERE coalesce(partition_date > (FROM moved_mark), true)
