-- Daily machines at home by cell and by zone, and guests in home cells.
SELECT report_date, count(*) FILTER (home_cell) AS by_cell,
       count(*) FILTER (availability_zone ILIKE '%home%') AS by_zone,
       by_cell - by_zone AS difference, count(*) FILTER (home_cell AND availability_zone IS NULL) AS cell_without_zone,
       count(*) FILTER (home_cell AND guest) AS guest_instances,
       coalesce(sum(vcpus) FILTER (home_cell AND guest), 0)::BIGINT AS guest_vcpus
FROM {{report_days}}
LEFT JOIN (
    SELECT report_date, availability_zone, vcpus, project_id IS NOT NULL AND NOT coalesce(home, false) AS guest,
           cell_name IN ('cloud!home1', 'cloud!home2', 'cloud!home3', 'cloud!private') AS home_cell
    FROM {{machine_days}} LEFT JOIN {{classified_projects}} USING (project_id)
    WHERE started OR ended OR (created < d AND (deleted IS NULL OR deleted > e))
) USING (report_date)
GROUP BY report_date
