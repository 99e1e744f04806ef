-- The balance per day, scope and faculty.
SELECT report_date, scope, faculty, sum(size_gb) AS granted
FROM {{scope_days}}
LEFT JOIN (
    SELECT report_date, unnest(["family", 'all']) AS scope, faculty, size_gb
    FROM {{ledger_entries}} JOIN {{report_days}} days ON booked < e
) USING (report_date, scope)
GROUP BY ALL
