-- Each gauge's readings at its latest time.
SELECT collection_id, product_code, extraction_date AS last_read, count(*) AS readings,
       sum(allocated_capacity)::DECIMAL(25, 2) AS provisioned, sum(used_capacity)::DECIMAL(25, 2) AS used
FROM {{gauge_readings}}
WHERE superseded = TIMESTAMP '9999-01-01'
GROUP BY ALL
