-- Machines whose end time and active flag contradict each other.
SELECT id AS instance_id, finding, project_id, created, deleted,
       CASE finding WHEN 'ended_without_time'
           THEN coalesce(vcpus, 0) * greatest(date_sub('second', created, TIMESTAMP '2018-07-01 06:00:00'), 0)
       END AS phantom_vcpu_seconds
FROM (
    SELECT *, 'ended_without_time' AS finding FROM instances WHERE deleted IS NULL AND NOT active
    UNION ALL SELECT *, 'active_after_delete' FROM instances WHERE deleted IS NOT NULL AND active
    UNION ALL SELECT *, 'deleted_before_created' FROM instances WHERE deleted < created
)
