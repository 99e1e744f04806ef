-- Yearly usage per user of the older cluster.
SELECT year(job_date)::INTEGER AS "year", user_id, first_name || ' ' || last_name AS "name", email, faculty,
       sum(cpu_usage) / 60 AS cpu_minutes, sum(mem)::BIGINT AS mem, sum(vmem)::BIGINT AS vmem
FROM hpc_jobs JOIN user_accounts ON id = user_id JOIN {{people}} ON address = email
WHERE email <> '' AND job_date IS NOT NULL
GROUP BY ALL
