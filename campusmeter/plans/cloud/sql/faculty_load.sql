-- The machines and vCPUs that each faculty held on each day.
SELECT report_date, faculty, count(id) AS instances, coalesce(sum(vcpus), 0)::BIGINT AS vcpus
FROM {{faculty_days}}
LEFT JOIN (
    SELECT report_date, faculty, id, vcpus
    FROM {{machine_days}} JOIN {{classified_projects}} USING (project_id)
    WHERE held AND home AND NOT personal
) USING (report_date, faculty)
GROUP BY ALL
