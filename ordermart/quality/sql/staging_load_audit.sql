WITH delivered AS (
    SELECT (order_id, customer_id, product_id, order_timestamp, price, quantity, payment_method,
            country) AS content,
           partition_date, count(*) AS copies
    FROM loadable_lake
    GROUP BY ALL
),
staged AS (
    SELECT (order_id, customer_id, product_id, order_timestamp, price, quantity, payment_method,
            country) AS content,
           count(*) AS held
    FROM staging_orders
    GROUP BY content
),
matched AS (
    SELECT partition_date, copies, coalesce(held, 0) AS held,
           sum(copies) OVER (PARTITION BY delivered.content) AS on_all_days
    FROM delivered LEFT JOIN staged ON delivered.content IS NOT DISTINCT FROM staged.content
)
SELECT partition_date, lake_rows,
       (lake_rows - coalesce(sum(copies), 0))::BIGINT AS unloadable_rows,
       sum(if(copies = on_all_days, copies, 0))::BIGINT AS compared_rows,
       sum(if(copies < on_all_days, copies, 0))::BIGINT AS shared_rows,
       sum(if(copies < on_all_days AND held BETWEEN 1 AND on_all_days - 1, copies, 0))::BIGINT
           AS uncertain_rows,
       sum(if(held = 0 OR copies = on_all_days, greatest(copies - held, 0), 0))::BIGINT
           AS missing_rows,
       sum(greatest(held - on_all_days, 0))::BIGINT AS surplus_rows,
       CASE WHEN unloadable_rows = lake_rows THEN 'unloadable'
            WHEN unloadable_rows + uncertain_rows = lake_rows THEN 'uncertain'
            WHEN unloadable_rows + uncertain_rows + missing_rows = lake_rows THEN 'absent'
            WHEN missing_rows > 0 THEN 'partial'
            WHEN surplus_rows > 0 THEN 'repeated'
            ELSE 'complete' END AS state
FROM (SELECT partition_date, count(*) AS lake_rows FROM lake_orders GROUP BY ALL)
LEFT JOIN matched USING (partition_date)
GROUP BY partition_date, lake_rows
