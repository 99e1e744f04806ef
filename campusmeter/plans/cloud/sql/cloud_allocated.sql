-- Daily vCPU quota, by faculty.
PIVOT {{faculty_quota}} ON lower(faculty) IN {{faculty_columns}} USING max(quota) GROUP BY report_date
