-- Nobody fetches the guard's row. It must still run, see the emptied fact, and stop the script.
TRUNCATE TABLE fact_orders;

SELECT assert_true(count(*) > 0, 'drill: the fact is empty') FROM fact_orders;

TRUNCATE TABLE dim_customer;
