-- What ran all day in the private cell, per project.
SELECT report_date, project_id, count(*) AS instances, coalesce(sum(vcpus), 0)::BIGINT AS vcpus, display_name,
       coalesce(organisation, 'Unknown') AS organisation, coalesce(faculty, 'Unknown') AS faculty
FROM {{machine_days}} LEFT JOIN {{classified_projects}} USING (project_id)
WHERE whole_day AND cell_name = 'cloud!private' AND project_id IS NOT NULL
GROUP BY ALL
