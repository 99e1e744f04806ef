-- Rows since the last load, per table.
SELECT table_name, count(*) FILTER (dated >= TIMESTAMP '2018-06-30') AS rows_since, max(dated) AS latest,
       rows_since = 0 AS stale
FROM (SELECT unnest(['instances', 'storage_ledger', 'storage_readings', 'hpc_jobs']) AS table_name)
LEFT JOIN {{dated_rows}} USING (table_name)
GROUP BY table_name
