-- Each usage row's faculty, and the rule that decided it.
WITH decided AS (
    SELECT u.*, text_faculty, p.faculty AS directory_faculty,
           (SELECT arg_min(label, lookup_id) FROM site_lookups
            WHERE kind = 'login_override' AND code = login) AS override,
           CASE WHEN starts_with(account, 'comp') THEN 'course'
                WHEN NOT contains(email, 'unihome') THEN 'address'
                WHEN text_faculty <> 'Unknown' THEN 'department'
                WHEN username IS NOT NULL THEN 'directory' END AS listed_by
    FROM {{hpc_read_usage}} u
    LEFT JOIN {{hpc_read_roster}} r ON r.quarter_label = u.quarter_label AND username = login
    LEFT JOIN {{department_faculties}} USING (department)
    LEFT JOIN {{people}} p ON address = email
)
SELECT file_id, line_no, quarter_label, account, login, "minutes",
       CASE listed_by WHEN 'course' THEN 'MSE' WHEN 'address' THEN 'External' WHEN 'department' THEN text_faculty
                      WHEN 'directory' THEN directory_faculty ELSE coalesce(override, 'External') END AS faculty,
       coalesce(listed_by, CASE WHEN override IS NULL THEN 'unlisted' ELSE 'override' END) AS decided_by
FROM decided
