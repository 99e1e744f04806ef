-- Whole CPU minutes by faculty, active users and all jobs, per quarter.
SELECT by_faculty.*,
       (SELECT count(*) FROM {{hpc_quarterly_users}} u WHERE u.quarter_label = q.quarter_label) AS active_users,
       (SELECT count(*) FROM hpc_jobs WHERE job_date BETWEEN q.s AND q.t) AS jobs
FROM {{report_quarters}} q
JOIN (
    PIVOT (SELECT * FROM {{report_quarters}} LEFT JOIN {{attributed_quarterly_users}} USING (quarter_label))
    ON lower(faculty) IN {{faculty_columns}} USING coalesce(sum(trunc(cpu_minutes)), 0)::BIGINT GROUP BY quarter_label
) by_faculty USING (quarter_label)
