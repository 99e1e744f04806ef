-- Every cluster account's faculty according to its typed department.
SELECT u.id AS user_id, text_faculty, matched_by,
       CASE WHEN contains(email, 'unihome') THEN text_faculty ELSE 'External' END AS faculty
FROM user_accounts u
JOIN {{department_faculties}} d ON d.department IS NOT DISTINCT FROM u.department
WHERE service = 'hpc'
