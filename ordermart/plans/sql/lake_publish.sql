SELECT * FROM lake_orders
