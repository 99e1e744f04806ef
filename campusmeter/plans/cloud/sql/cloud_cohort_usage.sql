-- One quarter's usage of a cohort of projects.
SELECT project_id, display_name, description, instances, vcpus, vcpu_hours,
       quota_instances, quota_vcpus, quota_memory, quota_volume_total, contact_email, chief_investigator
FROM (
    SELECT project_id, count(*) AS instances, coalesce(sum(m.vcpus), 0)::BIGINT AS vcpus,
           round(sum(coalesce(m.vcpus, 0) * date_sub('second', greatest(created, s), least(deleted, t))) / 3600)::BIGINT
               AS vcpu_hours
    FROM {{machine_quarters}} m
    WHERE overlaps_period AND quarter_label = '2017Q1'
    GROUP BY project_id
)
LEFT JOIN {{classified_projects}} USING (project_id)
LEFT JOIN {{current_allocations}} USING (project_id)
WHERE left(lower(display_name), 4) IN ('geo-', 'geo_') OR display_name ILIKE 'geopn%'
   OR (home AND display_name ILIKE '%atlas%') OR project_id = '7c1e5a90d3b24f68a1c07e93b5d2f846'
