-- Liters and units of the sales that have both, by quarter.
SELECT *, liters / nullif(quantity, 0) AS liters_per_unit
FROM (SELECT date_trunc('quarter', m.period)::DATE AS period, coalesce(sum(liters), 0) AS liters,
             coalesce(sum(quantity), 0)::BIGINT AS quantity
      FROM sales_months m LEFT JOIN dated_facts f ON m.period = f.period AND liters IS NOT NULL GROUP BY 1)
