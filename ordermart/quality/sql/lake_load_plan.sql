WITH days AS (
    SELECT unnest(generate_series(min(partition_date), max(partition_date), INTERVAL 1 DAY))::DATE
               AS day,
           (FROM staging_mark) AS watermark
    FROM lake_orders
)
SELECT day AS partition_date, count(l.partition_date) AS lake_rows, watermark,
       CASE WHEN lake_rows = 0 THEN 'missing'
            WHEN watermark IS NULL OR day > watermark THEN 'pending'
            ELSE 'passed' END AS state
FROM days LEFT JOIN lake_orders l ON l.partition_date = day
GROUP BY day, watermark
