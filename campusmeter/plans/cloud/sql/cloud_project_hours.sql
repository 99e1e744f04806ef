-- vCPU-hours per quarter and allocated home project.
SELECT quarter_end, project_id, project_name, coalesce(chief_investigator, '') AS chief_investigator, contact_email,
       vcpu_hours
FROM (
    SELECT quarter_end, project_id,
           round(sum(vcpus * date_sub('second', greatest(created, s), least(deleted, t))) / 3600)::BIGINT AS vcpu_hours
    FROM {{machine_quarters}}
    WHERE overlaps_period
    GROUP BY ALL
)
JOIN {{classified_projects}} USING (project_id)
JOIN {{current_allocations}} USING (project_id)
WHERE home AND vcpu_hours > 0
