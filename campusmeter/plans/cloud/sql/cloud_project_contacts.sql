-- Contacts, research code and quotas of the approved home projects.
SELECT project_id, chief_investigator, contact_email, for_code, end_date, description, COLUMNS('^quota_')
FROM {{classified_projects}}
JOIN {{current_allocations}} a USING (project_id)
JOIN {{classify_research_codes}} ON request_id = a.id
WHERE home AND NOT personal AND quota_instances > 0 AND contact_email IS NOT NULL
