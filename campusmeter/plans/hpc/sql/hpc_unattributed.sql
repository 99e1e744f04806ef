-- The addresses that end as Unknown or External.
SELECT CASE WHEN faculty = 'External' THEN 'external' WHEN contains(email, 'student') THEN 'student'
            ELSE 'staff' END AS category,
       email, count(DISTINCT quarter_label) AS "quarters"
FROM {{attributed_quarterly_users}}
WHERE faculty IN ('Unknown', 'External')
GROUP BY ALL
