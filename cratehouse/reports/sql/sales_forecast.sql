-- A trend and twelve monthly levels fitted to the monthly amounts, continued to the first quarter of 2011.
WITH months AS (
    SELECT month(period) AS month, year(period) - 2007.5::DOUBLE AS x, coalesce(sum(amount), 0)::DOUBLE AS y
    FROM sales_months LEFT JOIN dated_facts USING (period) GROUP BY period
), fit AS (
    SELECT *, avg(y) OVER (PARTITION BY month) AS level, sum(x * y) OVER () / sum(x * x) OVER () AS yearly_rise
    FROM months
), projection AS (
    SELECT make_date(2011, month, 1) AS period, x, level + 3.5 * yearly_rise AS forecast,
           1.959963984540054 * sqrt(sum(pow(y - level - x * yearly_rise, 2)) OVER () / (48 - 13)
                                    * (1 + 1 / 4 + 3.5 * 3.5 / sum(x * x) OVER ())) AS margin
    FROM fit
)
SELECT period, forecast, forecast - margin AS lower, forecast + margin AS upper
FROM projection
WHERE x = 1.5 AND quarter(period) = 1
