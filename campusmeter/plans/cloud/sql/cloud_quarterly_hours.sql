-- The projects' hours per quarter, by their assigned faculty.
PIVOT (
    SELECT quarter_end, vcpu_hours, CASE WHEN assigned_faculty IN {{faculty_names}} THEN assigned_faculty END AS faculty
    FROM {{report_quarters}}
    LEFT JOIN {{cloud_project_hours}} USING (quarter_end)
    LEFT JOIN projects ON id = project_id
) ON lower(faculty) IN {{faculty_columns}} USING coalesce(sum(vcpu_hours), 0)::BIGINT GROUP BY quarter_end
