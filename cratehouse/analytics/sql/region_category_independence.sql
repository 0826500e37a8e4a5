-- Chi-square and Cramér's V of region against category, for each year.
WITH sales AS (
    SELECT year, region, category FROM dated_facts WHERE 'Unknown' NOT IN (region, category)
), cells AS (
    SELECT year, region, category, n, coalesce(observed, 0) AS observed, in_region * in_category / n AS expected
    FROM (SELECT year, count(*) AS n FROM sales GROUP BY ALL)
    JOIN (SELECT year, region, count(*) AS in_region FROM sales GROUP BY ALL) USING (year)
    JOIN (SELECT year, category, count(*) AS in_category FROM sales GROUP BY ALL) USING (year)
    LEFT JOIN (SELECT *, count(*) AS observed FROM sales GROUP BY ALL) USING (year, region, category)
)
SELECT year, n AS line_count, sum(pow(observed - expected, 2) / expected) AS chi_square,
       ((count(DISTINCT region) - 1) * (count(DISTINCT category) - 1))::INTEGER AS degrees_of_freedom,
       sqrt(chi_square / nullif(n * (least(count(DISTINCT region), count(DISTINCT category)) - 1), 0)) AS cramers_v
FROM cells
GROUP BY year, n
