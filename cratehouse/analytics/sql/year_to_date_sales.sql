-- Each region and category by month, year to date, prior year and trailing twelve months.
WITH months AS (
    SELECT region, category, period, coalesce(sum(amount), 0) AS amount
    FROM (SELECT *, unnest((SELECT list(period) FROM sales_months)) AS period
          FROM (SELECT DISTINCT region, category FROM dated_facts))
    LEFT JOIN dated_facts USING (region, category, period)
    GROUP BY ALL
)
SELECT m.*,
       sum(o.amount) FILTER (year(o.period) = year(m.period)) AS ytd_amount,
       sum(o.amount) FILTER (year(o.period) = year(m.period) - 1 AND month(o.period) <= month(m.period))
           AS prior_ytd_amount,
       sum(o.amount) FILTER (m.period >= '2006-12-01' AND o.period > m.period - INTERVAL 1 YEAR) AS trailing_amount
FROM months m JOIN months o ON m.region = o.region AND m.category = o.category AND o.period <= m.period
GROUP BY m.region, m.category, m.period, m.amount
