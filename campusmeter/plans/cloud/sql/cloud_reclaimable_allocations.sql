-- Established home projects without a machine in the last 90 days, and any with running ones after their end date.
WITH recent AS (
    SELECT project_id, bool_or(active) AS running, sum(vcpus) FILTER (active) AS vcpus
    FROM (SELECT *, TIMESTAMP '2018-04-02 06:00:00' AS s, TIMESTAMP '2018-07-01 06:00:00' AS t FROM instances)
    WHERE (s <= deleted AND deleted < t) OR (s <= created AND created < t) OR (created < s AND (active OR deleted >= t))
    GROUP BY project_id
), newcomers AS (
    SELECT project_id, true AS newcomer FROM allocation_requests
    GROUP BY project_id HAVING min(least(submit_date, modified_time)) > TIMESTAMP '2018-04-02 06:00:00'
)
SELECT project_id, CASE WHEN running THEN 'expired' ELSE 'idle' END AS finding, faculty, contact_email, end_date,
       quota_vcpus, coalesce(vcpus, 0)::BIGINT AS running_vcpus
FROM {{classified_projects}}
JOIN {{current_allocations}} USING (project_id)
LEFT JOIN recent USING (project_id)
LEFT JOIN newcomers USING (project_id)
WHERE home AND NOT personal
  AND (running AND end_date < DATE '2018-07-01'
       OR running IS NULL AND newcomer IS NULL AND quota_instances > 0 AND contact_email IS NOT NULL)
