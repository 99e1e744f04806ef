-- Every usable reading, with its faculty and the time of its gauge's next reading.
SELECT g.*, "family", product, allocated_capacity - used_capacity AS headroom,
       CASE WHEN r.id IS NULL THEN 'External' ELSE coalesce(coded_faculty, 'Unknown') END AS faculty,
       coalesce(min(extraction_date) OVER (
           PARTITION BY g.collection_id, product_code ORDER BY extraction_date
           RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING
       ), TIMESTAMP '9999-01-01') AS superseded
FROM storage_readings g
LEFT JOIN {{storage_products}} USING (product_code)
LEFT JOIN storage_requests r ON r.id = g.collection_id AND institution_code = 2
LEFT JOIN {{storage_faculties}} USING (faculty_code)
WHERE g.collection_id IS NOT NULL AND product_code IS NOT NULL AND extraction_date IS NOT NULL
