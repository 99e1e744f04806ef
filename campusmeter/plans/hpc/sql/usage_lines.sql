-- Every record of the usage exports, account totals included. Unreadable minutes are null.
WITH records AS (
    SELECT file_id, line_no, quarter_label,
           string_split(line, CASE WHEN contains(first(line) OVER file, '|') THEN '|' ELSE ',' END) AS fields
    FROM (SELECT * REPLACE (if(line_no = 1 AND unicode(line) = 65279, line[2:], line) AS line) FROM {{file_lines}})
    WHERE kind = 'usage' AND line <> '' AND line NOT LIKE '#%'
    WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
    QUALIFY row_number() OVER file > 1
)
SELECT file_id, line_no, quarter_label, trim(fields[1], E' \t') AS account,
       coalesce(trim(fields[2], E' \t'), '') AS login,
       try_cast(regexp_extract(fields[3], '^[ \t]*([0-9]{1,15})[ \t]*$', 1) AS BIGINT) AS "minutes"
FROM records
