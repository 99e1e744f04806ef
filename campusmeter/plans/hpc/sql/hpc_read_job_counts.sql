-- The job-count lines that have a whole number of jobs.
SELECT * FROM {{job_count_lines}} WHERE jobs IS NOT NULL
