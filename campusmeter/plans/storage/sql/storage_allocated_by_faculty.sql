-- Daily granted storage per scope and faculty.
PIVOT {{daily_grants}} ON lower(faculty) IN {{storage_faculty_columns}}
USING coalesce(sum(granted), 0)::DECIMAL(25, 2) GROUP BY report_date, scope
