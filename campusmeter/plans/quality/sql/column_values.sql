-- How many rows hold each value, written as text, of each column of the profiled tables.
SELECT table_name, column_name, written, count(*) AS holders
FROM (
    SELECT 'instances' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM instances)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'projects', * FROM (SELECT COLUMNS(*)::VARCHAR FROM projects)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'user_accounts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM user_accounts)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'storage_ledger', * FROM (SELECT COLUMNS(*)::VARCHAR FROM storage_ledger)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'storage_readings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM storage_readings)
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
)
GROUP BY ALL
