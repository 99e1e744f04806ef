-- The days and measures on which the machine table and its replica disagree.
WITH alive AS (
    SELECT report_date, in_source, unnest([
               'alive', if(created BETWEEN d AND e, 'launched', NULL),
               if(availability_zone ILIKE '%home%', 'by_zone', NULL), if(home_cell, 'by_cell', NULL),
               if(home_cell AND availability_zone IS NULL, 'cell_without_zone', NULL)]) AS measure
    FROM (SELECT *, cell_name IN ('cloud!home1', 'cloud!home2', 'cloud!home3', 'cloud!private') AS home_cell
          FROM (SELECT *, true AS in_source FROM instances UNION ALL SELECT *, false FROM instances_replica))
    JOIN {{report_days}}
      ON created BETWEEN d AND e OR deleted BETWEEN d AND e OR (created < d AND (deleted IS NULL OR deleted > e))
)
SELECT report_date, measure, count(*) FILTER (in_source) AS source_count,
       count(*) FILTER (NOT in_source) AS replica_count, source_count - replica_count AS difference
FROM alive WHERE measure IS NOT NULL
GROUP BY report_date, measure HAVING difference <> 0
