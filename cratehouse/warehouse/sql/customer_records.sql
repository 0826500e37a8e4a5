-- Every staged customer record with its type and birth date read.
SELECT * REPLACE (
    CASE WHEN trim(customer_type, ' ') IN ('R', 'r') THEN 'R'
         WHEN trim(customer_type, ' ') IN ('W', 'w') THEN 'W' END AS customer_type,
    CASE WHEN regexp_full_match(birth_date, ' *(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) *') AND birth_date NOT LIKE '%0000%'
         THEN try_strptime(trim(birth_date), ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS birth_date)
FROM raw_customers
