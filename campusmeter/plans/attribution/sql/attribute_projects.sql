-- The assignments entered by hand, and derived ones for the approved home projects that lack one.
SELECT p.id AS project_id, coalesce(assigned_faculty, derived_faculty) AS allocated_faculty,
       assigned_faculty IS NULL AS inserted, CASE WHEN assigned_faculty IS NULL THEN for_code END AS for_code
FROM projects p
LEFT JOIN {{derived_faculties}} d ON d.project_id = p.id
WHERE assigned_faculty IS NOT NULL OR d.project_id IS NOT NULL
