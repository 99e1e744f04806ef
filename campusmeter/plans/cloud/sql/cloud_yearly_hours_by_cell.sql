-- One faculty's vCPU-hours per complete year, project and cell.
SELECT "year", project_id, cell_name, project_name, coalesce(chief_investigator, '') AS chief_investigator,
       contact_email,
       'MDHS' AS faculty, vcpu_hours
FROM (
    SELECT "year", project_id, cell_name, round(sum(seconds) / 3600)::BIGINT AS vcpu_hours
    FROM {{machine_years}} GROUP BY ALL
)
JOIN {{classified_projects}} USING (project_id)
JOIN {{current_allocations}} USING (project_id)
JOIN {{allocation_faculties}} USING (project_id)
WHERE home AND vcpu_hours > 0 AND "year" < 2018 AND list_contains(faculties, 'MDHS')
