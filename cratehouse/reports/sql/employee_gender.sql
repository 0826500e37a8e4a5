-- The amount by the seller's gender.
SELECT *, amount / nullif(sum(amount) OVER (), 0) AS share
FROM (SELECT gender, coalesce(sum(amount), 0) AS amount FROM described_facts GROUP BY ALL)
