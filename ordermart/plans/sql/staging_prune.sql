SELECT order_id, customer_id, product_id, order_timestamp, price,
       try_cast(quantity AS INT) AS quantity, payment_method, country
FROM checked_orders staged
WHERE source = 'staging'
  AND (order_date = (FROM staging_mark)
       OR NOT EXISTS (FROM fact_orders booked WHERE booked.order_id = staged.order_id)
       OR customer_id IS NOT NULL
          AND NOT EXISTS (FROM dim_customer known WHERE known.customer_id = staged.customer_id)
       OR product_id IS NOT NULL
          AND NOT EXISTS (FROM dim_product known WHERE known.product_id = staged.product_id)
       OR order_date IS NOT NULL AND NOT EXISTS (FROM dim_date WHERE date_key = staged.order_date))
