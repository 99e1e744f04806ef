-- What is left of each table without a key once one copy of every row is taken away.
SELECT table_name, date_trunc('month', dated)::DATE AS "month", count(*) AS extra_rows,
       coalesce(sum(figure), 0)::DECIMAL(25, 2) AS extra_total
FROM (
    SELECT 'storage_readings' AS table_name, extraction_date AS dated, used_capacity AS figure
    FROM (FROM storage_readings EXCEPT ALL SELECT DISTINCT * FROM storage_readings)
    UNION ALL
    SELECT 'hpc_jobs', job_date, cpu_usage FROM (FROM hpc_jobs EXCEPT ALL SELECT DISTINCT * FROM hpc_jobs)
)
GROUP BY ALL
