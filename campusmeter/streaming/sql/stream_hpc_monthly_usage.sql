-- Monthly usage per project over the distinct job records.
SELECT date_trunc('month', job_date)::DATE AS "month", project_id, count(*) AS jobs,
       coalesce(sum(cpu_usage), 0)::BIGINT AS cpu_seconds, max(mem) AS max_mem
FROM (SELECT DISTINCT * FROM hpc_jobs WHERE job_date IS NOT NULL)
GROUP BY ALL
