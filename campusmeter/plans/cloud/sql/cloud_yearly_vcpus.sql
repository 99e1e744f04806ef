-- The vCPUs of all of a project's machines per year, attributed to a person.
SELECT "year", project_id, project_name, chief_investigator, contact_email,
       CASE WHEN lead.faculty = 'Unknown' THEN contact.display_name ELSE lead.display_name END AS attributed_to,
       CASE WHEN lead.faculty = 'Unknown' THEN contact.faculty ELSE lead.faculty END AS faculty, vcpus
FROM (
    SELECT "year", project_id, sum(vcpus)::BIGINT AS vcpus
    FROM instances
    JOIN {{report_years}} years
      ON "year" IN (year(created), year(deleted)) OR (created < s AND (deleted IS NULL OR deleted >= t))
    GROUP BY ALL
)
JOIN {{classified_projects}} USING (project_id)
JOIN {{current_allocations}} USING (project_id)
JOIN {{people}} lead ON lead.address IS NOT DISTINCT FROM chief_investigator
JOIN {{people}} contact ON contact.address IS NOT DISTINCT FROM contact_email
WHERE home AND vcpus > 0 AND "year" >= 2013
