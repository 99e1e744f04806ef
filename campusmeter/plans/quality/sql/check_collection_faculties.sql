-- Collections with no request, no faculty or several.
SELECT * FROM (
    SELECT c.id AS collection_id, name AS collection_name,
           CASE WHEN count(r.id) = 0 THEN 'no_request'
                WHEN count(DISTINCT coded_faculty) > 1 THEN 'several_faculties'
                WHEN count(coded_faculty) = 0 AND bool_or(coalesce(institution_code, 2) = 2) THEN 'no_faculty'
           END AS finding,
           coalesce(string_agg(DISTINCT coded_faculty, ' ' ORDER BY coded_faculty), '') AS faculties
    FROM storage_collections c
    LEFT JOIN storage_requests r ON r.collection_id = c.id
    LEFT JOIN {{storage_faculties}} USING (faculty_code)
    GROUP BY c.id, name
)
WHERE finding IS NOT NULL
