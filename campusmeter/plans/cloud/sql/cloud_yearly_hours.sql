-- vCPU-hours per year and project, with all the faculties of the attributed person under the listing's labels.
WITH relabelled AS (
    SELECT address, string_agg(label, ' ' ORDER BY place) AS labels
    FROM (
        SELECT address, min(place) AS place,
               CASE WHEN band = '780' THEN 'Bio 21' WHEN faculty = 'Other' THEN 'Staff' ELSE faculty END AS label
        FROM {{directory_bands}} GROUP BY ALL
    ) GROUP BY address
), listed_people AS (
    SELECT p.address, display_name, coalesce(labels, faculty) AS labels
    FROM {{people}} p LEFT JOIN relabelled r ON r.address = lower(p.address) AND contains(p.address, 'unihome')
)
SELECT "year", project_id, project_name, coalesce(chief_investigator, '') AS chief_investigator, contact_email,
       CASE WHEN lead.labels = 'Unknown' THEN contact.display_name ELSE lead.display_name END AS attributed_to,
       CASE WHEN lead.labels = 'Unknown' THEN contact.labels ELSE lead.labels END AS faculties, vcpu_hours
FROM (SELECT "year", project_id, round(sum(seconds) / 3600)::BIGINT AS vcpu_hours FROM {{machine_years}} GROUP BY ALL)
JOIN {{classified_projects}} USING (project_id)
JOIN {{current_allocations}} a USING (project_id)
JOIN listed_people lead ON lead.address IS NOT DISTINCT FROM a.chief_investigator
JOIN listed_people contact ON contact.address IS NOT DISTINCT FROM a.contact_email
WHERE home AND vcpu_hours > 0
