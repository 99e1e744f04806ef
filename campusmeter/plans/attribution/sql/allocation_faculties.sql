-- Each current allocation's possible faculties: the investigator's, else the contact's, else the research code's.
SELECT a.project_id, r.for_code, r.faculty AS by_code,
       CASE WHEN lead.faculties <> ['Unknown'] THEN lead.faculties
            WHEN contact.faculties <> ['Unknown'] THEN contact.faculties
            ELSE [r.faculty] END AS faculties
FROM {{current_allocations}} a
JOIN {{classify_research_codes}} r ON r.request_id = a.id
JOIN {{people}} lead ON lead.address IS NOT DISTINCT FROM a.chief_investigator
JOIN {{people}} contact ON contact.address IS NOT DISTINCT FROM a.contact_email
