-- Headline counts, and the named faculties' shares of users and hours.
WITH figures AS (
    UNPIVOT (
        SELECT 'users' AS section, * EXCLUDE ("external", "unknown") FROM {{cloud_quarterly_users}}
        UNION ALL SELECT 'hours', * EXCLUDE ("external", "unknown") FROM {{cloud_quarterly_hours}}
    ) ON COLUMNS(* EXCLUDE (section, quarter_end)) INTO NAME faculty VALUE amount
), divided AS (
    SELECT *, nullif(sum(amount) OVER (PARTITION BY quarter_end, section), 0) AS whole,
           amount * 10000 // whole AS hundredths, amount * 10000 % whole AS left_over
    FROM figures
), sections AS (
    SELECT quarter_end, section, replace(upper(faculty), 'OTHER', 'SERVICES') AS label, amount,
           {{even_percent}} AS share
    FROM divided
    UNION ALL
    SELECT quarter_end, 'projects', label, amount, NULL
    FROM (
        UNPIVOT {{cloud_quarterly_activity}} ON projects_active, home_projects_active, home_users_active
        INTO NAME label VALUE amount
    )
)
SELECT quarter_label, section, label, amount AS "value", share::DECIMAL(5, 2) AS "percent"
FROM sections JOIN {{report_quarters}} USING (quarter_end)
