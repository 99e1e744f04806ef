-- The changes that turn the replica into the machine table.
WITH arriving AS (FROM instances EXCEPT FROM instances_replica)
SELECT id AS instance_id, if(r.id IS NULL, 'inserted', 'updated') AS "action",
       if(r.id IS NULL, NULL, concat_ws(',',
           if(s.active IS DISTINCT FROM r.active, 'active', NULL),
           if(s.availability_zone IS DISTINCT FROM r.availability_zone, 'availability_zone', NULL),
           if(s.cell_name IS DISTINCT FROM r.cell_name, 'cell_name', NULL),
           if(s.created IS DISTINCT FROM r.created, 'created', NULL),
           if(s.created_by IS DISTINCT FROM r.created_by, 'created_by', NULL),
           if(s.deleted IS DISTINCT FROM r.deleted, 'deleted', NULL),
           if(s.project_id IS DISTINCT FROM r.project_id, 'project_id', NULL),
           if(s.vcpus IS DISTINCT FROM r.vcpus, 'vcpus', NULL))) AS changed_columns,
       s.* EXCLUDE (id)
FROM arriving s LEFT JOIN instances_replica r USING (id)
UNION ALL
SELECT id, 'removed', NULL, * EXCLUDE (id) FROM instances_replica ANTI JOIN instances USING (id)
