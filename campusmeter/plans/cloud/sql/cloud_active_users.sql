-- Where users ran on each day.
WITH sightings AS (
    SELECT report_date, created_by, coalesce(home, false) AS ours,
           cell_name IN ('cloud!home1', 'cloud!home2', 'cloud!home3', 'cloud!private') AS home_cell
    FROM {{machine_days}} LEFT JOIN {{classified_projects}} USING (project_id)
    WHERE touches AND created_by IS NOT NULL AND project_id IS NOT NULL AND cell_name IS NOT NULL
), users AS (
    SELECT report_date, created_by, bool_or(ours AND home_cell) AS here, bool_or(ours AND NOT home_cell) AS away,
           bool_or(NOT ours AND home_cell) AS guest
    FROM sightings GROUP BY ALL
)
SELECT report_date, count(*) FILTER (here AND NOT away) AS at_home_only,
       count(*) FILTER (away AND NOT here) AS elsewhere_only,
       count(*) FILTER (here AND away) AS in_both, count(*) FILTER (guest) AS others_at_home
FROM {{report_days}} LEFT JOIN users USING (report_date)
GROUP BY ALL
