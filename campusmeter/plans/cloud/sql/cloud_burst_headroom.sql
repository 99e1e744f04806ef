-- Quota against use, per day and faculty.
SELECT report_date, faculty, quota AS allocated, vcpus AS used, quota - vcpus AS headroom,
       vcpus / nullif(quota, 0) AS utilisation,
       avg(vcpus::DOUBLE) OVER (PARTITION BY faculty ORDER BY report_date ROWS 29 PRECEDING) AS used_mean_30d
FROM {{faculty_load}} JOIN {{faculty_quota}} USING (report_date, faculty)
