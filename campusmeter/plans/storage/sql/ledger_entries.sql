-- The ledger entries of the reported products, with when each was booked and for whom.
SELECT l.*, "family", institution_code, coalesce(creation_date, TIMESTAMP '2014-11-14') AS booked,
       CASE WHEN institution_code <> 2 THEN 'External' ELSE coalesce(coded_faculty, 'Unknown') END AS faculty
FROM storage_ledger l
JOIN {{storage_products}} USING (product_code)
LEFT JOIN storage_requests r ON r.id = application_id
LEFT JOIN {{storage_faculties}} USING (faculty_code)
