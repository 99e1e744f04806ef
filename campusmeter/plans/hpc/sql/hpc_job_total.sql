-- Each quarter's jobs, overall and for accounts with a home user.
SELECT quarter_label, coalesce(sum(jobs), 0)::BIGINT AS all_jobs,
       coalesce(sum(jobs) FILTER (home), 0)::BIGINT AS home_jobs,
       count(line_no) - count(jobs) AS rejected_lines
FROM (SELECT DISTINCT quarter_label FROM saved_files WHERE kind = 'job_counts')
LEFT JOIN {{job_count_lines}} USING (quarter_label)
LEFT JOIN (
    SELECT DISTINCT quarter_label, account, true AS home FROM {{hpc_attribute_usage}} WHERE faculty <> 'External'
) USING (quarter_label, account)
GROUP BY quarter_label
