-- Each product's share of its category's amount.
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY category), 0) AS share
FROM (SELECT category, product_key, coalesce(sum(amount), 0) AS amount FROM described_facts GROUP BY ALL)
