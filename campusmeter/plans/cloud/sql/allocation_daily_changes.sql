-- Each project's last request versions of each day.
SELECT report_date, id AS request_id, project_id, contact_email, modified_time
FROM (SELECT *, unnest([modified_time::DATE - 1, modified_time::DATE]) AS report_date FROM allocation_requests)
WHERE project_id <> '' AND modified_time <= (report_date + 1)::TIMESTAMP
QUALIFY rank() OVER (PARTITION BY report_date, project_id ORDER BY modified_time DESC) = 1
