-- The vCPU quota of each faculty on each day.
SELECT report_date, days.faculty, coalesce(sum(quota_vcpus), 0)::BIGINT AS quota
FROM {{faculty_days}} days
LEFT JOIN (
    SELECT faculty, quota_vcpus,
           (SELECT max(modified_time) FROM allocation_requests r WHERE r.project_id = p.project_id) AS changed
    FROM {{classified_projects}} p
    WHERE home AND NOT personal
) p ON p.faculty = days.faculty AND (changed IS NULL OR changed <= e)
GROUP BY ALL
