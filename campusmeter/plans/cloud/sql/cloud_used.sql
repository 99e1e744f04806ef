-- Daily vCPUs in use, by faculty.
PIVOT {{faculty_load}} ON lower(faculty) IN {{faculty_columns}} USING max(vcpus) GROUP BY report_date
