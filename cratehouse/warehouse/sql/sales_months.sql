-- The first day of each month of the reporting years.
SELECT full_date AS period FROM dim_date WHERE day = 1 AND year >= 2006
