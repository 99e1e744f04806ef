-- The quarterly users, with the directory's faculty or else their department's.
SELECT u.*, coalesce(nullif(p.faculty, 'Unknown'), text_faculty) AS faculty
FROM {{hpc_quarterly_users}} u
JOIN {{people}} p ON address = email
JOIN {{department_faculties}} d ON d.department IS NOT DISTINCT FROM u.department
