-- Rows, nulls, distinct values, the commonest value's rows and the total, per column.
SELECT table_name, column_name, coalesce(sum(holders), 0)::BIGINT AS row_count,
       coalesce(sum(holders) FILTER (written IS NULL), 0)::BIGINT AS null_count, count(written) AS distinct_count,
       coalesce(max(holders) FILTER (written IS NOT NULL), 0) AS top_count,
       sum(CASE WHEN regexp_full_match(column_name, 'vcpus|size_gb|.*_capacity|quota_.*')
                THEN written::DECIMAL(22, 2) * holders END)::DECIMAL(25, 2) AS total
FROM information_schema.columns LEFT JOIN {{column_values}} USING (table_name, column_name)
WHERE table_name IN ('instances', 'projects', 'user_accounts', 'storage_ledger', 'storage_readings')
GROUP BY ALL
