-- The combinations of region, state and customer type that have a customer.
SELECT DISTINCT region, state, customer_type FROM dim_customer WHERE customer_key <> -1
