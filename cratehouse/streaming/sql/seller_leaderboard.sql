-- The ten best sellers of each month in the live system.
SELECT period, row_number() OVER (PARTITION BY period ORDER BY amount DESC, employee_key)::INTEGER AS position,
       employee_key, amount
FROM (SELECT period, employee_key, coalesce(sum(amount), 0) AS amount
      FROM described_facts WHERE source_system = 'current' AND period IS NOT NULL AND employee_key <> -1 GROUP BY ALL)
QUALIFY position <= 10
