-- Every figure of the charted tables after a first harvest, as chart points.
WITH attributed AS MATERIALIZED (
    SELECT p.* REPLACE (allocated_faculty AS assigned_faculty)
    FROM projects p LEFT JOIN {{attribute_projects}} a ON a.project_id = p.id
), figures AS (
    WITH projects AS (FROM attributed)
    UNPIVOT (
        SELECT 'cloud_used' AS table_name, * FROM {{cloud_used}}
        UNION ALL BY NAME SELECT 'cloud_allocated' AS table_name, * FROM {{cloud_allocated}}
        UNION ALL BY NAME SELECT 'cloud_active_users' AS table_name, * FROM {{cloud_active_users}}
        UNION ALL BY NAME SELECT 'cloud_quarterly_activity' AS table_name, * FROM {{cloud_quarterly_activity}}
        UNION ALL BY NAME SELECT 'cloud_quarterly_users' AS table_name, * FROM {{cloud_quarterly_users}}
        UNION ALL BY NAME SELECT 'cloud_quarterly_hours' AS table_name, * FROM {{cloud_quarterly_hours}}
        UNION ALL BY NAME SELECT 'storage_allocated' AS table_name, * FROM {{storage_allocated}}
        UNION ALL BY NAME SELECT 'storage_allocated_by_faculty' AS table_name, * FROM {{storage_allocated_by_faculty}}
        UNION ALL BY NAME SELECT 'storage_used' AS table_name, * FROM {{storage_used}}
        UNION ALL BY NAME SELECT 'storage_used_by_faculty' AS table_name, * FROM {{storage_used_by_faculty}}
        UNION ALL BY NAME SELECT 'storage_unused' AS table_name, * FROM {{storage_unused}}
        UNION ALL BY NAME SELECT 'storage_unused_by_faculty' AS table_name, * FROM {{storage_unused_by_faculty}}
        UNION ALL BY NAME SELECT 'storage_capacity' AS table_name, DATE '2018-07-01' AS report_date, *
                          FROM {{installed_capacity}}
        UNION ALL BY NAME SELECT 'storage_unallocated' AS table_name, report_date,
                                 0 AS computational, 0 AS market, 0 AS vault FROM {{report_days}}
    ) ON COLUMNS(* EXCLUDE (table_name, scope, report_date, quarter_end)) INTO NAME measure VALUE figure
)
SELECT table_name, coalesce(scope, 'all') AS scope,
       coalesce(coded_faculty, upper(measure[1]) || measure[2:]) AS series_key,
       epoch_ms(coalesce(report_date, quarter_end)::TIMESTAMP) AS epoch_ms,
       (row_number() OVER (PARTITION BY table_name, scope, measure ORDER BY report_date, quarter_end) - 1)::INTEGER
           AS "position",
       trunc(figure)::BIGINT AS "value"
FROM figures LEFT JOIN {{storage_faculties}} ON lower(coded_faculty) = measure
