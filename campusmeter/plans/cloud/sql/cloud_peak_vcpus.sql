-- The greatest load of each cell on each day, from one running sum over all its events.
WITH machines AS (
    SELECT coalesce(nullif(cell_name, ''), 'NULL') AS cell, created, deleted,
           CASE WHEN coalesce(deleted > created, active) THEN coalesce(vcpus, 0) ELSE 0 END AS size
    FROM instances
), changes AS (
    SELECT cell, created AS moment, size FROM machines
    UNION ALL SELECT cell, deleted, -size FROM machines WHERE deleted IS NOT NULL
    UNION ALL SELECT cell, unnest((SELECT list(d) FROM {{report_days}})), 0 FROM (SELECT DISTINCT cell FROM machines)
), loads AS (
    SELECT cell, moment, sum(size) OVER (PARTITION BY cell ORDER BY moment) AS vcpus FROM changes
)
SELECT report_date, cell, max(vcpus)::BIGINT AS peak_vcpus, first(moment ORDER BY vcpus DESC, moment) AS peak_at
FROM loads JOIN {{report_days}} days ON report_date = moment::DATE
GROUP BY ALL
