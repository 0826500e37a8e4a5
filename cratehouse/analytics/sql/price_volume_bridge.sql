-- Each category's yearly change in amount, split into volume, price and range effects.
WITH yearly AS (
    SELECT year, category, product_key, sum(quantity) AS q, sum(amount) AS a
    FROM dated_facts WHERE amount IS NOT NULL GROUP BY ALL
), paired AS (
    SELECT year, category, coalesce(q0, 0) AS q0, coalesce(a0, 0) AS a0, coalesce(q, 0) AS q1, coalesce(a, 0) AS a1
    FROM yearly
    FULL JOIN (SELECT year + 1 AS year, category, product_key, q AS q0, a AS a0 FROM yearly)
        USING (year, category, product_key)
)
SELECT year, category, sum(a0) AS prior_amount, sum(a1) AS amount,
       coalesce(sum((q1 - q0) * a0::DOUBLE / q0) FILTER (q0 > 0 AND q1 > 0), 0) AS volume_effect,
       coalesce(sum(a1 - q1 * a0::DOUBLE / q0) FILTER (q0 > 0 AND q1 > 0), 0) AS price_effect,
       coalesce(sum(a1 - a0) FILTER (q0 <= 0 OR q1 <= 0), 0)::DOUBLE AS range_effect
FROM paired
WHERE year BETWEEN 2007 AND 2009
GROUP BY year, category
