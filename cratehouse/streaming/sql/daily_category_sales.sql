-- The live system's totals by day and category, with the lines recorded over a day late.
WITH late AS (
    SELECT sold_on::DATE AS sale_date, coalesce(category, 'Unknown') AS category, count(*) AS lines
    FROM sales_current LEFT JOIN flat_products ON item = product_key
    WHERE recorded_at > sold_on + INTERVAL 24 HOURS
    GROUP BY 1, 2
)
SELECT sale_date, category, count(*) AS line_count, coalesce(max(lines), 0) AS late_lines,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(liters), 0) AS liters,
       coalesce(sum(amount), 0) AS amount
FROM described_facts LEFT JOIN late USING (sale_date, category)
WHERE source_system = 'current' AND sale_date IS NOT NULL
GROUP BY ALL
