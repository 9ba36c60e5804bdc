WITH placed AS (
    SELECT partition_date, total_amount,
           CASE WHEN reason IS NOT NULL THEN 'invalid'
                WHEN order_id IS NULL THEN 'null_id'
                WHEN order_id IN (SELECT order_id FROM fact_orders) THEN 'booked'
                WHEN order_id IN (SELECT order_id FROM staging_orders) THEN 'staged'
                ELSE 'unloaded' END AS place
    FROM checked_lake
)
SELECT partition_date,
       count(*) AS lake_rows,
       count(*) FILTER (place = 'invalid') AS invalid_rows,
       count(*) FILTER (place = 'null_id') AS null_id_rows,
       count(*) FILTER (place = 'booked') AS booked_rows,
       count(*) FILTER (place = 'staged') AS staged_rows,
       count(*) FILTER (place = 'unloaded') AS unloaded_rows,
       coalesce(sum(total_amount) FILTER (place = 'unloaded'), 0)::DECIMAL(22, 2) AS unloaded_amount
FROM placed
GROUP BY partition_date
