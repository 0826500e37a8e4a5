-- Every staged employee record with its gender and dates read.
SELECT * REPLACE (
    CASE WHEN trim(gender, ' ') IN ('F', 'f') THEN 'F' WHEN trim(gender, ' ') IN ('M', 'm') THEN 'M' END AS gender,
    CASE WHEN regexp_full_match(birth_date, ' *\d{5} *') THEN DATE '1899-12-30' + birth_date::INTEGER
         WHEN regexp_full_match(birth_date, ' *(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) *') AND birth_date NOT LIKE '%0000%'
         THEN try_strptime(trim(birth_date), ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS birth_date,
    CASE WHEN regexp_full_match(hire_date, ' *\d{5} *') THEN DATE '1899-12-30' + hire_date::INTEGER
         WHEN regexp_full_match(hire_date, ' *(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) *') AND hire_date NOT LIKE '%0000%'
         THEN try_strptime(trim(hire_date), ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS hire_date)
FROM raw_employees
