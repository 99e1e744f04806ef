-- Runs of days on which a project was over its quota.
WITH breaches AS (
    SELECT project_id, quota_vcpus, report_date, sum(vcpus) AS held_vcpus
    FROM {{machine_days}} JOIN {{classified_projects}} USING (project_id)
    WHERE held
    GROUP BY ALL
    HAVING held_vcpus > 0 AND held_vcpus > quota_vcpus
)
SELECT project_id, min(report_date) AS first_day, max(report_date) AS last_day, count(*)::INTEGER AS "days",
       quota_vcpus,
       max(held_vcpus)::BIGINT AS peak_vcpus, sum(held_vcpus - quota_vcpus)::BIGINT AS excess_vcpu_days
FROM (
    SELECT *, report_date - (row_number() OVER (PARTITION BY project_id ORDER BY report_date))::INTEGER AS run
    FROM breaches
)
GROUP BY project_id, quota_vcpus, run
