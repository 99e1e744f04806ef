-- vCPU time by year, organisation and cell, with subtotals.
SELECT CASE grouping("year", organisation, cell_name)
           WHEN 0 THEN 'detail' WHEN 1 THEN 'organisation' WHEN 2 THEN 'cell' WHEN 3 THEN 'year'
           ELSE 'total' END AS "level",
       "year", organisation, cell_name, sum(seconds)::BIGINT AS vcpu_seconds,
       round(sum(seconds) / 3600)::BIGINT AS vcpu_hours
FROM {{machine_years}} LEFT JOIN projects ON id = project_id
GROUP BY GROUPING SETS (("year", organisation, cell_name), ("year", organisation), ("year", cell_name), ("year"), ())
HAVING count(*) > 0
