-- Each machine's vCPU-seconds in each year that it overlaps.
SELECT "year", project_id, cell_name,
       coalesce(vcpus, 0) * date_sub('second', greatest(created, s), least(charged_until, t)) AS seconds
FROM (SELECT *, coalesce(deleted, TIMESTAMP '2018-07-01 06:00:00') AS charged_until FROM instances)
JOIN {{report_years}} years ON created < t AND (deleted IS NULL OR deleted > s)
