-- Every day of 2000 to 2009.
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS full_date, year(d)::INTEGER AS year,
       quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month, day(d)::INTEGER AS day
FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2010-01-01', INTERVAL 1 DAY) AS days(d)
