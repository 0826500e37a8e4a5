-- The known regions ranked by amount.
SELECT *, rank() OVER (ORDER BY amount DESC)::INTEGER AS rank
FROM (SELECT region, coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(liters), 0) AS liters,
             coalesce(sum(amount), 0) AS amount
      FROM described_facts WHERE region <> 'Unknown' GROUP BY ALL)
