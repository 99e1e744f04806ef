-- The usage rows of known logins, with the directory's faculty.
SELECT file_id, line_no, u.quarter_label, login, full_name, email, faculty, "minutes"
FROM {{hpc_read_usage}} u
JOIN {{hpc_read_roster}} r ON r.quarter_label = u.quarter_label AND username = login
JOIN {{people}} ON address = email
