-- Where each product's units would go, by what its buyers bought on their other occasions in the category.
WITH sales AS (
    SELECT * FROM described_facts WHERE quantity > 0 AND product_key <> -1
), sold AS (
    SELECT product_key, sum(quantity) AS units, sum(amount) / sum(quantity) FILTER (amount IS NOT NULL) AS price,
           quantile_disc(max(sale_date), 0.5) OVER () - max(sale_date) < 90 AS on_sale
    FROM sales GROUP BY product_key
), bought AS (
    SELECT customer_key, category, product_key, count(*) AS lines,
           sum(count(*)) OVER (PARTITION BY customer_key, category) - 1 AS others
    FROM sales WHERE customer_key <> -1 GROUP BY customer_key, category, product_key
    QUALIFY others > 0
), weights AS (
    SELECT a.product_key, CASE WHEN on_sale THEN nullif(b.product_key, a.product_key) END AS substitute_key,
           sum(a.lines * (b.lines - (a.product_key = b.product_key)::INTEGER) / a.others) AS weight
    FROM bought a JOIN bought b USING (customer_key, category) JOIN sold ON sold.product_key = b.product_key
    GROUP BY ALL
)
SELECT own.product_key, substitute_key, coalesce(weight / sum(weight) OVER (PARTITION BY own.product_key), 1) AS share,
       share * own.units AS quantity,
       share * own.units * (IF(substitute_key IS NULL, 0, other.price) - own.price) AS amount_change
FROM sold own
LEFT JOIN weights USING (product_key)
LEFT JOIN sold other ON other.product_key = substitute_key
