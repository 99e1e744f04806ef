-- Projects whose faculty differs from the derived one, with their hours.
SELECT d.project_id, assigned_faculty AS stored_faculty, derived_faculty,
       coalesce(sum(vcpu_hours), 0)::BIGINT AS hours_affected
FROM {{derived_faculties}} d
JOIN projects p ON p.id = d.project_id AND assigned_faculty <> derived_faculty
LEFT JOIN {{cloud_project_hours}} h ON h.project_id = d.project_id
GROUP BY ALL
