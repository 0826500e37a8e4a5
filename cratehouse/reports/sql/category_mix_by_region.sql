-- Each category's share of a region and of the whole.
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY region), 0) AS share,
       sum(amount) OVER (PARTITION BY category) / nullif(sum(amount) OVER (), 0) AS overall_share
FROM (SELECT region, category, coalesce(sum(amount), 0) AS amount FROM described_facts GROUP BY ALL)
