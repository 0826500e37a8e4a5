-- The lines of the delivered stock files, a malformed one whole.
WITH lines AS (
    SELECT file_id, generate_subscripts(parts, 1)::INTEGER AS line_no, unnest(parts) AS line
    FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS parts FROM stock_files)
), split AS (
    SELECT *, CASE WHEN len(string_split(line, '|')) = 3 THEN string_split(line, '|') END AS fields
    FROM lines
    WHERE trim(line, ' ') <> '' AND NOT (line_no = 1 AND line = 'product_id|movement_date|quantity')
)
SELECT file_id, line_no, nullif(fields[1], '') AS product_id, nullif(fields[2], '') AS movement_date,
       nullif(fields[3], '') AS quantity, CASE WHEN fields IS NULL THEN line END AS corrupt_line
FROM split
