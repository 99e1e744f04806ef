-- Category values that have no report column.
SELECT *, count(*) AS row_count
FROM (
    SELECT 'projects' AS table_name, 'assigned_faculty' AS column_name, assigned_faculty AS "value"
    FROM projects WHERE assigned_faculty NOT IN {{faculty_names}}
    UNION ALL SELECT 'storage_requests', 'faculty_code', faculty_code::VARCHAR
    FROM storage_requests WHERE faculty_code NOT BETWEEN 1 AND 11
    UNION ALL SELECT 'storage_ledger', 'product_code', product_code::VARCHAR
    FROM storage_ledger WHERE product_code NOT IN (1, 4, 10, 23, 24)
    UNION ALL SELECT 'storage_readings', 'product_code', product_code::VARCHAR
    FROM storage_readings WHERE product_code NOT IN (1, 4, 10, 23, 24)
)
GROUP BY ALL
