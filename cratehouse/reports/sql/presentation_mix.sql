-- Each presentation's share of a year's units.
SELECT *, quantity / nullif(sum(quantity) OVER (PARTITION BY year), 0) AS share
FROM (SELECT year, volume_cm3, container, coalesce(sum(quantity), 0)::BIGINT AS quantity FROM dated_facts GROUP BY ALL)
