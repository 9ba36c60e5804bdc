WITH RECURSIVE unbooked AS (
    SELECT partition_date, count(*) FILTER (NOT is_staged) AS unloaded,
           sum(total_amount) FILTER (NOT is_staged) AS amount, count(*) FILTER (is_staged) AS staged
    FROM (
        SELECT *, EXISTS (FROM staging_orders s WHERE s.order_id = u.order_id) AS is_staged
        FROM unbooked_orders u
        WHERE source = 'lake' AND order_id IS NOT NULL
    )
    GROUP BY partition_date
),
-- The watermark if it has skipped anything, and the dates to which backfills would move it.
horizons (horizon) AS (
    SELECT watermark FROM staging_mark JOIN unbooked ON partition_date <= watermark AND unloaded > 0
    UNION
    SELECT order_date
    FROM horizons JOIN unbooked ON partition_date <= horizon
    JOIN checked_lake USING (partition_date)
    WHERE loadable AND order_date > horizon
)
SELECT min(partition_date) AS start_date,
       max(partition_date) AS end_date,
       sum(unloaded)::BIGINT AS unloaded_rows,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS unloaded_amount,
       sum(staged)::BIGINT AS staged_rows
FROM (
    SELECT *, partition_date - (row_number() OVER (ORDER BY partition_date))::INT AS stretch
    FROM unbooked
    WHERE partition_date <= (SELECT max(horizon) FROM horizons)
)
GROUP BY stretch
