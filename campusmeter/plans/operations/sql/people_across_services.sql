-- Every sighting of an address in a quarter, merged per person.
WITH held AS (
    SELECT quarter_label, collection_id AS id
    FROM {{gauge_readings}}
    JOIN {{report_quarters}} quarters ON extraction_date < quarter_end AND quarter_end <= superseded
    WHERE product IS NOT NULL
    GROUP BY ALL
    HAVING sum(used_capacity) > 0
), sightings AS (
    SELECT quarter_label, email AS address, 'cloud' AS seen_on
    FROM {{machine_quarters}} m JOIN user_accounts u ON u.id = created_by WHERE active_in_period
    UNION ALL SELECT quarter_label, email, 'older_cluster'
    FROM hpc_jobs JOIN user_accounts u ON u.id = user_id JOIN {{report_quarters}} ON job_date BETWEEN s AND quarter_end
    UNION ALL SELECT quarter_label, email, 'newer_cluster'
    FROM {{hpc_user_usage}} SEMI JOIN {{report_quarters}} USING (quarter_label)
    UNION ALL SELECT quarter_label,
                     if(trim(c.email_address, E' \t') <> '', c.email_address, c.business_email_address), 'storage'
    FROM held JOIN (SELECT id, unnest(custodians) AS c FROM storage_collections) USING (id) WHERE c.role_code = 293
), served AS (
    SELECT quarter_label, lower(trim(address, E' \t')) AS email, list(DISTINCT seen_on) AS services
    FROM sightings WHERE email <> '' GROUP BY ALL
), listed AS (
    SELECT address AS email, arg_min(faculty, place) AS first_faculty FROM {{directory_bands}} GROUP BY ALL
)
SELECT quarter_label, email, if(contains(email, 'unihome'), coalesce(first_faculty, 'Unknown'), 'External') AS faculty,
       'cloud' IN services AS cloud, 'older_cluster' IN services AS older_cluster,
       'newer_cluster' IN services AS newer_cluster, 'storage' IN services AS "storage"
FROM served LEFT JOIN listed USING (email)
