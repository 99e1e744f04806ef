-- Hours and usage rows by faculty, and each quarter's totals.
WITH figures AS MATERIALIZED {{hpc_faculty_hours}}
SELECT quarter_label, 'hours' AS section, faculty AS label, "hours" AS "value" FROM figures
UNION ALL
SELECT quarter_label, 'projects', faculty, usage_rows FROM figures
UNION ALL
SELECT quarter_label, 'totals', 'core_hours', sum("minutes")::BIGINT // 60 FROM figures GROUP BY quarter_label
UNION ALL
SELECT DISTINCT quarter_label, 'totals', 'jobs', home_jobs
FROM figures LEFT JOIN {{hpc_job_total}} USING (quarter_label)
