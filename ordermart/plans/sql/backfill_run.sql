WITH fact AS (
    SELECT order_id, order_date, total_amount, false AS inserted FROM fact_orders
    UNION ALL
    SELECT order_id, order_date, total_amount, true
    FROM unbooked_orders SEMI JOIN backfill_days USING (partition_date)
    WHERE source = 'lake'
)
SELECT order_date AS metric_date,
       count(order_id)::INT AS total_orders,
       try_cast(sum(total_amount) AS DECIMAL(14, 2)) AS revenue,
       count(*) FILTER (inserted) AS rows_inserted,
       if(EXISTS (FROM backfill_days)
          AND (SELECT count(DISTINCT order_id) = count(*)
                      AND bool_or(order_date = DATE '2026-01-05')
               FROM fact),
          'success', 'failed') AS status
FROM fact
GROUP BY order_date
