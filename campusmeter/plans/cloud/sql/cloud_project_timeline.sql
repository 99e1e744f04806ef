-- Each project's lifetimes in one quarter, as one text.
SELECT project_id, count(*) AS instances,
       string_agg(strftime(greatest(created, s), '%Y-%m-%d %H:%M:%S') || ' - '
                  || strftime(least(deleted, t), '%Y-%m-%d %H:%M:%S'), ' | ' ORDER BY created, id) AS spans
FROM {{machine_quarters}}
WHERE quarter_label = '2017Q1' AND created < t AND (deleted IS NULL OR deleted >= s)
GROUP BY project_id
