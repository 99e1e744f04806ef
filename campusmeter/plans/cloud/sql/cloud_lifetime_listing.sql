-- Each machine's lifetime within one quarter, and its charge.
SELECT project_id, id AS instance_id, created,
       strftime(begins, '%Y-%m-%d %H:%M:%S') || ' - ' || strftime(ends, '%Y-%m-%d %H:%M:%S') AS span,
       vcpus, if(deleted = s, 0, coalesce(vcpus, 0) * date_sub('second', begins, ends)) AS vcpu_seconds
FROM (SELECT *, TIMESTAMP '2017-01-01' AS s, TIMESTAMP '2017-04-01' AS t,
             greatest(created, s) AS begins, least(deleted, t) AS ends FROM instances)
WHERE created < t AND (deleted IS NULL OR deleted >= s)
