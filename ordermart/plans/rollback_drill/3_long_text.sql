-- The country is one character too long for its column, so the dimension must stay.
TRUNCATE TABLE dim_customer;

INSERT INTO dim_customer (customer_id, country) VALUES ('drill', 'Singapore');
