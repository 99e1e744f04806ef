-- Quarterly machines, projects and vCPUs under each period rule.
SELECT quarter_label, "rule", count(id) AS instances, count(DISTINCT project_id) AS projects,
       coalesce(sum(vcpus), 0)::BIGINT AS vcpus
FROM (
    SELECT quarter_label, unnest(['active_in_period', 'active_by_end_time', 'changed_or_running', 'overlaps_period'])
        AS "rule"
    FROM {{report_quarters}}
)
LEFT JOIN (
    SELECT * FROM (
        UNPIVOT {{machine_quarters}} ON active_in_period, active_by_end_time, changed_or_running, overlaps_period
        INTO NAME "rule" VALUE counts
    ) WHERE counts
) USING (quarter_label, "rule")
GROUP BY ALL
