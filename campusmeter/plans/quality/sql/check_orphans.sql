-- Projects that are nobody's default project, with the contacts on their requests.
SELECT DISTINCT p.id AS project_id, contact_email, submit_date, r.id IS NOT NULL AS has_request
FROM projects p
LEFT JOIN allocation_requests r ON r.project_id = p.id
WHERE NOT EXISTS (FROM user_accounts WHERE default_project = p.id)
