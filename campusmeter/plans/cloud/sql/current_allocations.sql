-- Each project's current request version.
SELECT * FROM allocation_requests
WHERE project_id <> ''
QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY modified_time DESC NULLS LAST, id) = 1
