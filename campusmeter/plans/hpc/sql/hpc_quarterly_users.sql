-- Quarterly usage per user in home and collaborative projects.
SELECT quarter_label, user_id, email, department,
       sum(cpu_usage) / 60 AS cpu_minutes, sum(mem)::BIGINT AS mem, sum(vmem)::BIGINT AS vmem
FROM hpc_jobs JOIN user_accounts ON id = user_id JOIN {{report_quarters}} quarters ON job_date BETWEEN s AND t
WHERE email <> '' AND regexp_matches(lower(project_id), 'home|col')
GROUP BY ALL
