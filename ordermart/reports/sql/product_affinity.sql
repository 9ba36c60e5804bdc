SELECT *,
       shared_buyers / buyers_a AS confidence,
       shared_buyers * (SELECT count(DISTINCT customer_id) FROM purchases) / (buyers_a * buyers_b)
           AS lift
FROM product_pairs
