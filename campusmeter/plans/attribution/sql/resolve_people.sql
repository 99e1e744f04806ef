-- Every account's faculties and display name.
SELECT u.id AS user_id, p.faculty, p.faculties, p.display_name
FROM user_accounts u
JOIN {{people}} p ON p.address IS NOT DISTINCT FROM u.email
