SELECT time_bucket(INTERVAL 15 MINUTE, order_time) - to_minutes(earlier) AS window_start, country,
       count(order_id) AS total_orders,
       sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM valid_lake WHERE order_time IS NOT NULL)
GROUP BY ALL
