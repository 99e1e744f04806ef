-- Control totals per table and month.
SELECT table_name, date_trunc('month', dated)::DATE AS "month", count(*) AS row_count,
       coalesce(sum(figure), 0)::DECIMAL(25, 2) AS total
FROM {{dated_rows}}
GROUP BY ALL
