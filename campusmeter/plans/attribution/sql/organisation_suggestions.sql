-- Each project's commonest domain, and the name that most projects of the deciding domain go by.
WITH members AS (
    SELECT project_id, lower(trim(split_part(email, '@', -1), E' \t')) AS "domain", count(*) AS n
    FROM (SELECT project_id, created_by AS id FROM instances UNION SELECT default_project, id FROM user_accounts)
    JOIN user_accounts USING (id)
    WHERE contains(email, '@') AND "domain" <> ''
    GROUP BY ALL
), placed AS MATERIALIZED (
    SELECT id AS project_id, organisation, nullif(trim(organisation, E' \t'), '') AS spelling,
           (SELECT first("domain" ORDER BY n DESC, "domain") FROM members WHERE members.project_id = id) AS "domain"
    FROM projects
), pairs AS (
    SELECT spelling, "domain", count(*) AS n
    FROM placed WHERE spelling IS NOT NULL AND "domain" IS NOT NULL GROUP BY ALL
), named AS (
    SELECT "domain" AS deciding, first(spelling ORDER BY n DESC, spelling) AS name FROM pairs GROUP BY ALL
), usual AS (
    SELECT spelling, first("domain" ORDER BY n DESC, "domain") AS usual_domain FROM pairs GROUP BY ALL
)
SELECT project_id, organisation, "domain", coalesce(name, spelling) AS suggested_organisation,
       coalesce(organisation ILIKE '%home%', false) <> coalesce(suggested_organisation ILIKE '%home%', false)
           AS changes_home
FROM placed LEFT JOIN usual USING (spelling) LEFT JOIN named ON deciding = if(spelling IS NULL, "domain", usual_domain)
