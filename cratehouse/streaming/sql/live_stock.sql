-- The movements on the well-formed lines of the delivered stock files.
WITH lines AS (
    SELECT file_id, generate_subscripts(parts, 1)::INTEGER AS line_no, string_split(unnest(parts), '|') AS fields
    FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS parts FROM stock_files)
), typed AS (
    SELECT file_id, line_no,
           CASE WHEN regexp_full_match(fields[1], ' *[+-]?\d+ *') THEN try_cast(fields[1] AS BIGINT) END AS product_id,
           CASE WHEN regexp_full_match(fields[2], ' *(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) *')
                 AND fields[2] NOT LIKE '%0000%'
                THEN try_strptime(trim(fields[2]), ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS movement_date,
           CASE WHEN regexp_full_match(fields[3], ' *[+-]?\d+ *') THEN try_cast(fields[3] AS INTEGER) END AS quantity
    FROM lines
    WHERE len(fields) = 3 AND NOT (line_no = 1 AND fields = ['product_id', 'movement_date', 'quantity'])
)
SELECT file_id, line_no, strftime(movement_date, '%Y%m%d')::INTEGER AS date_key, movement_date,
       year(movement_date)::INTEGER AS movement_year, coalesce(product_key, -1) AS product_key, quantity
FROM typed LEFT JOIN flat_products ON product_id = product_key
