-- The share of the retail amount that the largest fifth of retail customers brings.
WITH customers AS (
    SELECT coalesce(sum(amount), 0) AS spent,
           row_number() OVER (ORDER BY spent DESC) <= ceil(count(*) OVER () / 5) AS is_top
    FROM described_facts WHERE customer_type = 'R' GROUP BY customer_key
)
SELECT count(*) AS n_customers, count(*) FILTER (is_top) AS n_top,
       (100 * sum(spent) FILTER (is_top))::DOUBLE / nullif(100 * sum(spent), 0) AS top_share,
       top_share >= 0.8 AS pareto_holds
FROM customers
