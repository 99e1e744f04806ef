-- Unused storage by faculty, as chart points.
SELECT scope, series_key, epoch_ms(report_date::TIMESTAMP) AS epoch_ms,
       (report_date - DATE '2016-07-01')::INTEGER AS "position",
       trunc(amount)::BIGINT AS "value"
FROM (UNPIVOT {{storage_unused_by_faculty}} ON COLUMNS(* EXCLUDE (report_date, scope)) INTO NAME faculty VALUE amount)
JOIN (SELECT coded_faculty AS series_key FROM {{storage_faculties}} UNION ALL VALUES ('External'), ('Unknown')) labels
  ON faculty = lower(series_key)
