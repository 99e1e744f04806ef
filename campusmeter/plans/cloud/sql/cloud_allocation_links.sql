-- Projects and the original request that their JSON names.
SELECT p.id AS project_id, display_name, r.id AS request_id
FROM (
    SELECT *, CASE WHEN json_valid(extra) THEN json_extract(extra, '$.allocation_id')::VARCHAR END AS named
    FROM projects
) p
JOIN allocation_requests r ON r.id = try_cast(trim(named, '"') AS BIGINT)
WHERE regexp_full_match(named, '-?[0-9]+|"[0-9]+"') AND display_name NOT ILIKE 'pt-%' AND parent_request_id IS NULL
