-- Each day's twenty largest home projects.
SELECT * FROM (
    SELECT report_date, project_id, coalesce(sum(vcpus), 0)::BIGINT AS vcpus, display_name AS tenant_name
    FROM {{machine_days}} JOIN {{classified_projects}} USING (project_id)
    WHERE lasting AND home
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY vcpus DESC, project_id) <= 20
