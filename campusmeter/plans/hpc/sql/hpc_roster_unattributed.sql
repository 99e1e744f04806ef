-- The roster addresses whose usage is reported as Unknown or External.
SELECT faculty, email, count(DISTINCT u.quarter_label) AS "quarters", sum("minutes")::BIGINT AS "minutes"
FROM {{hpc_attribute_usage}} u
JOIN {{hpc_read_roster}} r ON r.quarter_label = u.quarter_label AND username = login
WHERE faculty IN ('Unknown', 'External') AND decided_by IN ('address', 'department', 'directory')
GROUP BY ALL
