-- Distinct home addresses per quarter, by faculty.
PIVOT (
    SELECT quarter_end, faculty
    FROM {{report_quarters}}
    LEFT JOIN (
        SELECT DISTINCT quarter_end, lower(email) AS address
        FROM {{machine_quarters}} JOIN user_accounts u ON u.id = created_by
        WHERE active_in_period AND email ILIKE '%home%'
    ) USING (quarter_end)
    LEFT JOIN {{people}} USING (address)
) ON lower(faculty) IN {{faculty_columns}} USING count(*) GROUP BY quarter_end
