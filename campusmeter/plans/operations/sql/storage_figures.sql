-- Every figure in the six storage tables that are computed from the ledger and the readings.
UNPIVOT (
    SELECT 'storage_allocated' AS table_name, * FROM {{storage_allocated}}
    UNION ALL BY NAME SELECT 'storage_used' AS table_name, * FROM {{storage_used}}
    UNION ALL BY NAME SELECT 'storage_unused' AS table_name, * FROM {{storage_unused}}
    UNION ALL BY NAME SELECT 'storage_allocated_by_faculty' AS table_name, * EXCLUDE (scope)
                      FROM {{storage_allocated_by_faculty}}
    UNION ALL BY NAME SELECT 'storage_used_by_faculty' AS table_name, * EXCLUDE (scope) FROM {{storage_used_by_faculty}}
    UNION ALL BY NAME SELECT 'storage_unused_by_faculty' AS table_name, * EXCLUDE (scope)
                      FROM {{storage_unused_by_faculty}}
) ON COLUMNS(* EXCLUDE (table_name, report_date)) INTO NAME column_name VALUE figure
