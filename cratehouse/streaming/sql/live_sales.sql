-- The fact rows of the live system.
SELECT * FROM fact_sales WHERE source_system = 'current'
