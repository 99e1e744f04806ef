-- Each faculty's use and share as each of the last five quarters' last day began.
WITH held AS (
    SELECT quarter_label, collection_id, sum(used_capacity) AS used
    FROM {{gauge_readings}}
    JOIN {{report_quarters}} quarters ON extraction_date < quarter_end AND quarter_end <= superseded
    WHERE product IS NOT NULL
    GROUP BY ALL
    HAVING used > 0
), requested AS (
    SELECT collection_id, replace(arg_max(coded_faculty, id), 'Services', 'External') AS by_request
    FROM storage_requests JOIN {{storage_faculties}} USING (faculty_code)
    GROUP BY collection_id
), kept AS (
    SELECT id AS collection_id, coalesce(nullif(private.faculty, 'Unknown'), business.faculty) AS by_custodian
    FROM (SELECT id, list_filter(custodians, lambda c: c.role_code = 293)[-1] AS custodian FROM storage_collections)
    JOIN {{people}} private ON private.address IS NOT DISTINCT FROM custodian.email_address
    JOIN {{people}} business ON business.address IS NOT DISTINCT FROM custodian.business_email_address
), totals AS (
    SELECT quarter_label, faculty, coalesce(sum(used), 0) AS used
    FROM (SELECT quarter_label, unnest(list_value{{faculty_names}}) AS faculty FROM {{report_quarters}})
    LEFT JOIN (
        SELECT quarter_label, used, coalesce(by_request, by_custodian, 'Unknown') AS faculty
        FROM held LEFT JOIN requested USING (collection_id) LEFT JOIN kept USING (collection_id)
    ) USING (quarter_label, faculty)
    WHERE quarter_label >= '2017Q2'
    GROUP BY ALL
), divided AS (
    SELECT *, nullif(sum((used * 100)::HUGEINT) OVER (PARTITION BY quarter_label), 0) AS whole,
           (used * 1000000)::HUGEINT // whole AS hundredths, (used * 1000000)::HUGEINT % whole AS left_over
    FROM totals
)
SELECT quarter_label, faculty, used::DECIMAL(25, 2) AS used, {{even_percent}} AS "percent"
FROM divided
