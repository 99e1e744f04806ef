-- Distinct users and projects of the last 30 days, per cell and overall.
SELECT report_date, cell, count(DISTINCT created_by) AS users, count(DISTINCT project_id) AS projects
FROM (SELECT *, coalesce(nullif(cell_name, ''), 'NULL') AS cell FROM instances)
JOIN (SELECT report_date, e - INTERVAL 30 DAY AS s, e AS t FROM {{report_days}}) windows
  ON (s <= deleted AND deleted < t) OR (s <= created AND created < t) OR (created < s AND (active OR deleted >= t))
GROUP BY GROUPING SETS ((report_date, cell), (report_date))
