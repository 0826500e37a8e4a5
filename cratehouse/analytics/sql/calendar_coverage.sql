-- How the dates of each source fit the calendar.
SELECT source, count(*) AS row_count, count(*) - count(dated) AS undated_rows,
       count(dated) - count(full_date) AS outside_rows, min(full_date) AS first_date, max(full_date) AS last_date,
       last_date - first_date + 1 - count(DISTINCT full_date) AS silent_days
FROM (SELECT source_system AS source, sale_date AS dated FROM sales_lines
      UNION ALL
      SELECT 'stock', movement_date FROM fact_stock)
LEFT JOIN dim_date ON dated = full_date
GROUP BY source
