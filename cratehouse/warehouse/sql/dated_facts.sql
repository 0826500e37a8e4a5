-- The described sales of the reporting years.
SELECT * FROM described_facts WHERE year BETWEEN 2006 AND 2009
