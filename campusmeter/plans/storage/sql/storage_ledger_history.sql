-- Every ledger entry with its position and the balance after it.
SELECT l.id AS entry_id, collection_id, product_code, (row_number() OVER so_far)::INTEGER AS "position", size_gb,
       (sum(coalesce(size_gb, 0)) OVER so_far)::DECIMAL(25, 2) AS balance, creation_date, last_modified,
       name AS collection_name, institution_code, replace(faculty, 'Services', 'US') AS faculty
FROM {{ledger_entries}} l LEFT JOIN storage_collections c ON c.id = collection_id
WINDOW so_far AS (PARTITION BY collection_id, product_code ORDER BY l.id)
