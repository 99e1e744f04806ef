-- What the rules make of each typed department. Join with IS NOT DISTINCT FROM.
WITH typed AS (
    SELECT department, lower(trim(coalesce(department, ''), E' \t')) AS text
    FROM (SELECT department FROM user_accounts UNION SELECT department FROM {{hpc_read_roster}})
), matched AS (
    SELECT *,
           (SELECT arg_min(label, lookup_id) FROM site_lookups
            WHERE kind = 'department_alias' AND code = text) AS by_alias,
           (SELECT arg_min(label, lookup_id) FROM site_lookups
            WHERE kind = 'department_contains' AND contains(text, code)) AS by_fragment
    FROM typed
)
SELECT department, text, coalesce(by_alias, by_fragment, 'Unknown') AS text_faculty,
       CASE WHEN by_alias IS NOT NULL THEN 'alias' WHEN by_fragment IS NOT NULL THEN 'fragment'
            ELSE 'none' END AS matched_by
FROM matched
