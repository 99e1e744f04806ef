-- Six distinct counts per quarter.
SELECT q.quarter_end,
       count(DISTINCT m.project_id) FILTER (changed_or_running) AS projects_active,
       count(DISTINCT m.project_id) FILTER (active_in_period AND home AND NOT personal) AS home_projects_active,
       count(DISTINCT m.project_id) FILTER (active_in_period AND home) AS all_home_projects_active,
       count(DISTINCT m.project_id) FILTER (active_in_period AND email ILIKE '%home%') AS home_participation,
       count(DISTINCT lower(email)) FILTER (active_in_period) AS all_users_active,
       count(DISTINCT created_by) FILTER (active_in_period AND email ILIKE '%home%') AS home_users_active
FROM {{report_quarters}} q
LEFT JOIN {{machine_quarters}} m ON m.quarter_end = q.quarter_end
LEFT JOIN {{classified_projects}} p ON p.project_id = m.project_id
LEFT JOIN user_accounts u ON u.id = created_by
GROUP BY ALL
