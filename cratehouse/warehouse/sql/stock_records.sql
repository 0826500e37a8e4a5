-- Every staged stock movement with its date and quantity read.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(movement_date, ' *(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) *')
          AND movement_date NOT LIKE '%0000%'
         THEN try_strptime(trim(movement_date), ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS movement_date,
    CASE WHEN regexp_full_match(quantity, ' *[+-]?\d+ *') THEN try_cast(quantity AS INTEGER) END AS quantity)
FROM raw_stock
