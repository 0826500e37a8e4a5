-- Customer ids grouped by any chain of equal emails, or equal names and birth dates.
WITH RECURSIVE people AS (
    SELECT customer_id AS id, birth_date,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address,
           translate(trim(customer_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM customer_records WHERE customer_id >= 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id)
), matches AS (
    SELECT a.id, b.id AS other FROM people a JOIN people b USING (address) WHERE contains(address, '@')
    UNION
    SELECT a.id, b.id FROM people a JOIN people b USING (name, birth_date) WHERE name <> ''
), reach(origin, id) AS (
    SELECT id, id FROM people
    UNION
    SELECT origin, other FROM reach JOIN matches USING (id) WHERE origin < other
)
SELECT id AS customer_key, min(origin) AS group_key, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY id
