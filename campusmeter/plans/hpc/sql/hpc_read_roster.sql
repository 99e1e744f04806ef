-- The last record of each username in each quarter's rosters.
WITH records AS (
    SELECT file_id, line_no, quarter_label,
           list_transform(
               regexp_extract_all(line || ',', '[ \t]*("(?:[^"]|"")*"|[^,]*)[ \t]*,', 1),
               lambda field: trim(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"')
                                       ELSE field END, E' \t')
           ) AS fields
    FROM (SELECT * REPLACE (CASE line_no WHEN 1 THEN ltrim(line, chr(65279)) ELSE line END AS line) FROM {{file_lines}})
    WHERE kind = 'roster' AND line <> '' AND line NOT LIKE '#%'
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
)
SELECT quarter_label, fields[1] AS username, coalesce(fields[2], '') AS email,
       coalesce(fields[3], '') AS full_name, coalesce(fields[4], '') AS department
FROM records
WHERE fields[1] <> ''
QUALIFY row_number() OVER (PARTITION BY quarter_label, fields[1] ORDER BY file_id DESC, line_no DESC) = 1
