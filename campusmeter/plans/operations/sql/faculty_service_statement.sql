-- Each faculty's figures from the five committee reports.
SELECT quarter_label, share.faculty, cloud_hours, cloud_users, used AS storage_gb, older_cluster_minutes,
       coalesce(newer_cluster_hours, 0) AS newer_cluster_hours
FROM (SELECT *, lower(faculty) AS unit FROM {{storage_quarterly_share}}) share
JOIN {{report_quarters}} USING (quarter_label)
JOIN (UNPIVOT {{cloud_quarterly_hours}} ON COLUMNS(* EXCLUDE (quarter_end)) INTO NAME unit VALUE cloud_hours)
    USING (quarter_end, unit)
JOIN (UNPIVOT {{cloud_quarterly_users}} ON COLUMNS(* EXCLUDE (quarter_end)) INTO NAME unit VALUE cloud_users)
    USING (quarter_end, unit)
JOIN (
    UNPIVOT {{hpc_quarterly_faculty}} ON COLUMNS(* EXCLUDE (quarter_label)) INTO NAME unit VALUE older_cluster_minutes
)
    USING (quarter_label, unit)
LEFT JOIN (
    SELECT quarter_label, lower(label) AS unit, "value" AS newer_cluster_hours
    FROM {{hpc_committee_report}} WHERE section = 'hours'
) USING (quarter_label, unit)
