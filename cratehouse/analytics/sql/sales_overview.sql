-- What each region buys, by category and year.
SELECT region, category, year, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(liters), 0) AS liters, coalesce(sum(amount), 0) AS amount
FROM described_facts
GROUP BY ALL
