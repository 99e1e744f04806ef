-- The one faculty that the rules give each approved home project.
SELECT project_id, for_code,
       CASE WHEN len(faculties) = 1 THEN faculties[1]
            WHEN list_contains(faculties, by_code) THEN by_code
            WHEN list_contains(faculties, 'MDHS') THEN 'MDHS'
            ELSE list_filter(faculties, lambda f: f <> 'Other')[-1] END AS derived_faculty
FROM {{allocation_faculties}}
WHERE project_id IN (SELECT project_id FROM {{cloud_project_contacts}})
