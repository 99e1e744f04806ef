-- Daily machines and vCPUs under each daily rule.
SELECT report_date, unnest(['touches_day', 'touches_day_lasting', 'held_on_day', 'ran_whole_day']) AS "rule",
       unnest(machines) AS instances, coalesce(unnest(sizes), 0)::BIGINT AS vcpus
FROM (
    SELECT report_date,
           [count(*) FILTER (touches), count(*) FILTER (lasting), count(*) FILTER (held),
            count(*) FILTER (whole_day)] AS machines,
           [sum(vcpus) FILTER (touches), sum(vcpus) FILTER (lasting),
            sum(vcpus) FILTER (held), sum(vcpus) FILTER (whole_day)] AS sizes
    FROM {{report_days}} LEFT JOIN {{machine_days}} USING (report_date)
    GROUP BY report_date
)
