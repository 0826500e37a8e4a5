-- The known states ranked by amount within their region.
SELECT *, rank() OVER (PARTITION BY region ORDER BY amount DESC)::INTEGER AS rank
FROM (SELECT region, state, coalesce(sum(amount), 0) AS amount
      FROM described_facts WHERE 'Unknown' NOT IN (region, state) GROUP BY ALL)
