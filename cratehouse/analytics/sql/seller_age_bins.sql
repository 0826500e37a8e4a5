-- For each sale, which of five equal ranges of selling ages its seller was in.
SELECT source_system, invoice_id, line_no, sale_date, employee_age,
       CASE WHEN employee_age = lo THEN 0 WHEN employee_age = hi THEN 4
            ELSE 5 * (employee_age - lo) // (hi - lo) END AS age_bin
FROM (SELECT *, min(employee_age) OVER () AS lo, max(employee_age) OVER () AS hi FROM fact_sales)
