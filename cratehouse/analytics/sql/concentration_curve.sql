-- Every customer from the largest down, with running shares.
SELECT *, row_number() OVER largest_first AS position, sum(amount) OVER largest_first AS running_amount,
       position / count(*) OVER () AS member_share, running_amount / nullif(sum(amount) OVER (), 0) AS amount_share
FROM (SELECT customer_key, coalesce(sum(amount), 0) AS amount FROM fact_sales WHERE customer_key <> -1 GROUP BY ALL)
WINDOW largest_first AS (ORDER BY amount DESC, customer_key)
