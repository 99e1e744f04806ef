-- Null, matched and dangling rows and unused parents, per foreign key.
WITH children AS (
    SELECT 'instances.project_id' AS child, project_id AS points_to FROM instances
    UNION ALL SELECT 'instances.created_by', created_by::VARCHAR FROM instances
    UNION ALL SELECT 'hpc_jobs.user_id', user_id::VARCHAR FROM hpc_jobs
    UNION ALL SELECT 'storage_ledger.application_id', application_id::VARCHAR FROM storage_ledger
    UNION ALL SELECT 'storage_ledger.collection_id', collection_id::VARCHAR FROM storage_ledger
    UNION ALL SELECT 'storage_readings.collection_id', collection_id::VARCHAR FROM storage_readings
), parents AS (
    SELECT 'instances.project_id' AS parent_of, id FROM projects
    UNION ALL SELECT unnest(['instances.created_by', 'hpc_jobs.user_id']), id::VARCHAR FROM user_accounts
    UNION ALL SELECT 'storage_ledger.application_id', id::VARCHAR FROM storage_requests
    UNION ALL SELECT unnest(['storage_ledger.collection_id', 'storage_readings.collection_id']), id::VARCHAR
              FROM storage_collections
    -- Gives a foreign key its row even when both of its tables are empty.
    UNION ALL SELECT unnest(['instances.project_id', 'instances.created_by', 'hpc_jobs.user_id',
                             'storage_ledger.application_id', 'storage_ledger.collection_id',
                             'storage_readings.collection_id']), NULL
)
SELECT coalesce(c.child, parent_of) AS child,
       count(c.child) - count(points_to) AS null_rows,
       count(points_to) FILTER (id IS NOT NULL) AS matched_rows,
       count(points_to) FILTER (id IS NULL) AS dangling_rows,
       count(DISTINCT points_to) FILTER (id IS NULL) AS dangling_keys,
       count(id) FILTER (c.child IS NULL) AS unused_parents,
       CASE WHEN null_rows > 0 THEN 0 ELSE unused_parents END AS surely_unused_parents
FROM children c FULL JOIN parents ON parent_of = c.child AND id = points_to
GROUP BY 1
