-- The lines of the job-count exports; jobs is null on a rejected line.
SELECT file_id, line_no, quarter_label, fields[2] AS account,
       CASE WHEN regexp_full_match(fields[4], '[0-9]{1,15}') THEN fields[4]::BIGINT END AS jobs
FROM (SELECT *, regexp_extract_all(line, '[^ \t]+') AS fields FROM {{file_lines}})
WHERE kind = 'job_counts' AND len(fields) > 0 AND line NOT LIKE '#%'
