-- The allocations of two people, and of home projects with a matching name.
SELECT project_id,
       list_has_any([lower(chief_investigator), lower(contact_email)],
                    ['ilvara.teskow@unihome.example', 'dorwen.malkiro@unihome.example']) AS by_person,
       coalesce(home AND display_name ILIKE '%informatics%', false) AS by_name,
       chief_investigator, contact_email, display_name, description, organisation, COLUMNS('^quota_')
FROM {{current_allocations}} LEFT JOIN {{classified_projects}} USING (project_id)
WHERE by_person OR by_name
