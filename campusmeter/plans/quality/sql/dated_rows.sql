-- The rows of the four large tables, each with its time and its control figure.
SELECT 'instances' AS table_name, created AS dated, vcpus::DECIMAL(25, 2) AS figure FROM instances
UNION ALL SELECT 'storage_ledger', creation_date, size_gb FROM storage_ledger
UNION ALL SELECT 'storage_readings', extraction_date, used_capacity FROM storage_readings
UNION ALL SELECT 'hpc_jobs', job_date, cpu_usage FROM hpc_jobs
