-- The catalogue's present size in GB per product family.
SELECT (1000 * coalesce(sum(capacity) FILTER (code = '1'), 0))::DECIMAL(25, 2) AS computational,
       (1000 * coalesce(sum(capacity) FILTER (code IN ('4', '23', '24')), 0))::DECIMAL(25, 2) AS market,
       (1000 * coalesce(sum(capacity) FILTER (code = '10'), 0))::DECIMAL(25, 2) AS vault
FROM site_lookups
WHERE kind = 'product'
