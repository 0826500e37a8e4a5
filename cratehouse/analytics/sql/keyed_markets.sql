-- The combinations of region, state and customer type, numbered in that order.
SELECT DISTINCT dense_rank() OVER (ORDER BY region, state, customer_type)::INTEGER AS market_key,
       region, state, customer_type
FROM dim_customer
WHERE customer_key <> -1
