-- The frequency of each value of the category columns.
WITH counted AS (
    SELECT table_name, column_name, written, count(*) AS row_count
    FROM (
        SELECT 'instances' AS table_name, unnest(['cell_name', 'availability_zone', 'active']) AS column_name,
               unnest([cell_name, availability_zone, active::VARCHAR]) AS written
        FROM instances
        UNION ALL SELECT 'projects', unnest(['organisation', 'personal', 'enabled']),
                         unnest([organisation, personal::VARCHAR, enabled::VARCHAR]) FROM projects
        UNION ALL SELECT 'storage_requests', unnest(['institution_code', 'faculty_code']),
                         unnest([institution_code, faculty_code])::VARCHAR FROM storage_requests
        UNION ALL SELECT 'storage_ledger', 'product_code', product_code::VARCHAR FROM storage_ledger
        UNION ALL SELECT 'storage_readings', 'product_code', product_code::VARCHAR FROM storage_readings
    )
    GROUP BY ALL
), divided AS (
    SELECT *, sum(row_count) OVER (PARTITION BY table_name, column_name) AS whole,
           row_count * 10000 // whole AS hundredths, row_count * 10000 % whole AS left_over
    FROM counted
)
SELECT table_name, column_name, written AS "value", row_count, {{even_percent}} AS "percent"
FROM divided
