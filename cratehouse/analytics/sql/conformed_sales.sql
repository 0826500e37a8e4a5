-- The live system's lines in the common layout.
SELECT * FROM sales_lines WHERE source_system = 'current'
