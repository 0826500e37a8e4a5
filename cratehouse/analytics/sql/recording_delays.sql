-- The lines of each month that were recorded after it ended.
SELECT period, count(*) AS line_count,
       count(*) FILTER (recorded_at >= ended) AS missing_after_0_days,
       count(*) FILTER (recorded_at >= ended + INTERVAL 7 DAYS) AS missing_after_7_days,
       count(*) FILTER (recorded_at >= ended + INTERVAL 30 DAYS) AS missing_after_30_days,
       max(recorded_at)::DATE AS complete_on
FROM (SELECT recorded_at, date_trunc('month', sold_on)::DATE AS period, period + INTERVAL 1 MONTH AS ended
      FROM sales_current WHERE sold_on >= DATE '2000-01-01')
GROUP BY period
