WITH days AS (
    SELECT unnest(generate_series(min(partition_date), max(partition_date), INTERVAL 1 DAY))::DATE
               AS partition_date
    FROM lake_orders
),
delivered AS (SELECT partition_date, count(*) AS delivered_rows FROM lake_orders GROUP BY ALL)
SELECT partition_date,
       coalesce(delivered_rows, 0) AS lake_rows,
       median(delivered_rows) OVER (ORDER BY partition_date
                                    ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS usual_rows,
       CASE WHEN lake_rows = 0 THEN 'missing'
            WHEN usual_rows IS NULL THEN 'first'
            WHEN lake_rows < usual_rows / 2 THEN 'low'
            WHEN lake_rows > usual_rows * 2 THEN 'high'
            ELSE 'usual' END AS state
FROM days LEFT JOIN delivered USING (partition_date)
