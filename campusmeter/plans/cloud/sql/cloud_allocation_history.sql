-- Projects and cores under the request version in force on each day.
SELECT report_date, faculty, count(project_id) AS projects, coalesce(sum(cores), 0)::BIGINT AS cores
FROM {{faculty_days}}
LEFT JOIN (
    SELECT report_date, faculty, project_id, cores
    FROM allocation_requests
    JOIN {{classified_projects}} USING (project_id)
    JOIN {{report_days}} days ON modified_time IS NULL OR modified_time <= e
    WHERE home AND NOT personal
    QUALIFY row_number() OVER (PARTITION BY report_date, project_id ORDER BY modified_time DESC NULLS LAST, id) = 1
) USING (report_date, faculty)
GROUP BY ALL
