SELECT * FROM dim_date
UNION ALL
SELECT DISTINCT order_date, (isodow(order_date) % 7)::INT, month(order_date)::INT,
       quarter(order_date)::INT, year(order_date)::INT, isodow(order_date) > 5
FROM valid_staging ANTI JOIN dim_date ON date_key = order_date
WHERE order_date IS NOT NULL
