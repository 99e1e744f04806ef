-- The readings in force per day, scope and faculty.
SELECT report_date, scope, faculty, sum(used_capacity) AS used, sum(headroom) AS unused
FROM {{scope_days}}
LEFT JOIN (
    SELECT report_date, unnest(["family", 'all']) AS scope, faculty, used_capacity, headroom
    FROM {{gauge_readings}} JOIN {{report_days}} days ON extraction_date < e AND e <= superseded
    WHERE "family" IS NOT NULL
) USING (report_date, scope)
GROUP BY ALL
