-- The connected groups of projects, from the least project that can reach each one.
WITH RECURSIVE neighbours AS MATERIALIZED {{project_neighbours}}, reached(origin, project_id) AS (
    (SELECT project_id, project_id FROM neighbours GROUP BY project_id HAVING project_id = min(neighbour))
    UNION
    SELECT origin, neighbour FROM reached JOIN neighbours USING (project_id) WHERE neighbour > origin
), members AS (
    SELECT project_id, min(origin) AS group_id FROM reached GROUP BY project_id
)
SELECT project_id, group_id, group_projects, group_users
FROM members
JOIN (
    SELECT group_id, count(DISTINCT project_id) AS group_projects, count(DISTINCT created_by) AS group_users
    FROM members JOIN instances USING (project_id)
    GROUP BY group_id
) USING (group_id)
