-- Daily unused storage per scope and faculty.
PIVOT {{daily_gauges}} ON lower(faculty) IN {{storage_faculty_columns}}
USING coalesce(sum(unused), 0)::DECIMAL(25, 2) GROUP BY report_date, scope
