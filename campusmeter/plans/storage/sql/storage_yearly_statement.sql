-- Granted and used storage per home collection as each 31 December began.
WITH cutoffs AS (
    SELECT "year", t - INTERVAL 1 DAY AS cutoff FROM {{report_years}} WHERE "year" >= 2015
), balances AS (
    SELECT "year", collection_id, sum(size_gb) AS allocated
    FROM {{ledger_entries}} JOIN cutoffs ON booked < cutoff
    WHERE institution_code = 2
    GROUP BY ALL
), held AS (
    SELECT "year", collection_id, sum(used_capacity) AS used
    FROM {{gauge_readings}} JOIN cutoffs ON extraction_date < cutoff AND cutoff <= superseded
    GROUP BY ALL
), first_requests AS (
    SELECT l.collection_id, first(faculty_code ORDER BY l.id) AS faculty_code
    FROM storage_ledger l JOIN storage_requests r ON r.id = application_id AND institution_code = 2
    GROUP BY ALL
), details AS (
    SELECT id AS collection_id,
           list_transform([name, c.first_name, c.last_name, c.email_address, c.business_email_address],
                          lambda piece: trim(piece, E' \t\r\n')) AS pieces
    FROM (SELECT *, list_filter(custodians, lambda one: one.role_code = 293)[1] AS c FROM storage_collections)
)
SELECT "year", collection_id, coalesce(coded_faculty, 'Unknown') AS faculty, coalesce(pieces[1], '') AS collection_name,
       trim(concat(pieces[2], ' ', pieces[3])) AS custodian_name,
       coalesce(pieces[4], '') AS email_address, coalesce(pieces[5], '') AS business_email_address,
       coalesce(allocated, 0)::DECIMAL(25, 2) AS allocated, coalesce(used, 0)::DECIMAL(25, 2) AS used
FROM balances
JOIN first_requests USING (collection_id)
LEFT JOIN {{storage_faculties}} USING (faculty_code)
LEFT JOIN details USING (collection_id)
LEFT JOIN held USING ("year", collection_id)
