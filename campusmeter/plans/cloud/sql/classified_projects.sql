-- The projects, with whether each is a home project and the faculty that it is reported under.
SELECT id AS project_id, * EXCLUDE (id), coalesce(organisation ILIKE '%home%', false) AS home,
       CASE WHEN assigned_faculty IN {{faculty_names}} THEN assigned_faculty ELSE 'Unknown' END AS faculty
FROM projects
