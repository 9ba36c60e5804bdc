SELECT order_date AS metric_date,
       count(order_id)::INT AS total_orders,
       try_cast(sum(total_amount) AS DECIMAL(14, 2)) AS revenue,
       try_cast(mean_cents(total_amount) AS DECIMAL(10, 2)) AS avg_order_value,
       (SELECT count(*) FROM loadable_lake SEMI JOIN pending_days USING (partition_date))
           AS rows_processed,
       (SELECT if(count(DISTINCT order_id) = count(*) AND bool_or(order_date = DATE '2026-03-01'),
                  'success', 'failed')
        FROM fact_after_daily_run) AS status
FROM fact_after_daily_run
GROUP BY order_date
