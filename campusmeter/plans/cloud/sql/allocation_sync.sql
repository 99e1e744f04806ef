-- The current allocations after a first load and one merge.
SELECT c.project_id, c.id AS request_id, c.contact_email, c.modified_time,
       count(*) FILTER (r.modified_time IS NOT DISTINCT FROM c.modified_time) AS tied_versions,
       CASE WHEN bool_and(first_load) THEN 'kept' WHEN bool_or(first_load) THEN 'updated'
            ELSE 'inserted' END AS "action"
FROM {{current_allocations}} c
JOIN (
    SELECT *, coalesce(modified_time < TIMESTAMP '2016-06-23', true) AS first_load FROM allocation_requests
) r USING (project_id)
GROUP BY ALL
