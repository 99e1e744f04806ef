-- The digest of the eight cloud tables, computed with the stored assignments in place of the hand-made ones.
WITH attributed AS MATERIALIZED (
    SELECT p.* REPLACE (allocated_faculty AS assigned_faculty)
    FROM projects p LEFT JOIN {{attribute_projects}} a ON a.project_id = p.id
)
SELECT table_name, column_name, count(figure) AS row_count, min(dated) AS first_date, max(dated) AS last_date,
       coalesce(sum(figure), 0)::BIGINT AS total
FROM (
    WITH projects AS (FROM attributed)
    UNPIVOT (
        SELECT 'cloud_used' AS table_name, * RENAME (report_date AS dated) FROM {{cloud_used}}
        UNION ALL BY NAME SELECT 'cloud_allocated' AS table_name, * RENAME (report_date AS dated)
                          FROM {{cloud_allocated}}
        UNION ALL BY NAME SELECT 'cloud_active_users' AS table_name, * RENAME (report_date AS dated)
                          FROM {{cloud_active_users}}
        UNION ALL BY NAME SELECT 'cloud_top_projects' AS table_name, report_date AS dated, vcpus
                          FROM {{cloud_top_projects}}
        UNION ALL BY NAME SELECT 'cloud_private_cell' AS table_name, report_date AS dated, instances, vcpus
                          FROM {{cloud_private_cell}}
        UNION ALL BY NAME SELECT 'cloud_quarterly_activity' AS table_name, * RENAME (quarter_end AS dated)
                          FROM {{cloud_quarterly_activity}}
        UNION ALL BY NAME SELECT 'cloud_quarterly_users' AS table_name, * RENAME (quarter_end AS dated)
                          FROM {{cloud_quarterly_users}}
        UNION ALL BY NAME SELECT 'cloud_quarterly_hours' AS table_name, * RENAME (quarter_end AS dated)
                          FROM {{cloud_quarterly_hours}}
    ) ON COLUMNS(* EXCLUDE (table_name, dated)) INTO NAME column_name VALUE figure
)
FULL JOIN (
    VALUES ('cloud_top_projects', 'vcpus'), ('cloud_private_cell', 'instances'), ('cloud_private_cell', 'vcpus')
) possibly_empty(table_name, column_name) USING (table_name, column_name)
GROUP BY ALL
