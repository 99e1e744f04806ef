-- The digest of the eight storage tables after a first run, which has no capacity for any reported day.
SELECT table_name, column_name, count(*) AS row_count, min(report_date) AS first_date, max(report_date) AS last_date,
       sum(figure)::DECIMAL(35, 2) AS total
FROM (
    FROM {{storage_figures}}
    UNION ALL SELECT 'storage_capacity', DATE '2018-07-01', * FROM (UNPIVOT {{installed_capacity}} ON COLUMNS(*))
    UNION ALL SELECT 'storage_unallocated', report_date, unnest(['computational', 'market', 'vault']), 0
              FROM {{report_days}}
)
GROUP BY ALL
