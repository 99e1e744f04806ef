-- Names that are only found or only expected.
WITH found AS (
    SELECT 'cell' AS "domain", coalesce(nullif(cell_name, ''), 'NULL') AS "value" FROM instances
    UNION SELECT 'product', label FROM site_lookups WHERE kind = 'product'
), expected AS (
    SELECT replace(kind, 'known_', ''), code FROM site_lookups WHERE kind IN ('known_cell', 'known_product')
)
SELECT *, 'new' AS status FROM (FROM found EXCEPT FROM expected)
UNION ALL SELECT *, 'missing' FROM (FROM expected EXCEPT FROM found)
