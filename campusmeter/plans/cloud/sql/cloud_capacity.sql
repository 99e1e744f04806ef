-- Daily cores per funding source.
WITH returns AS (
    SELECT try_cast(split_part(line, ',', 1) AS DATE) AS report_date, split_part(line, ',', 2) AS source,
           try_cast(split_part(line, ',', 3) AS BIGINT) AS cores
    FROM {{file_lines}}
    WHERE file_id IN (SELECT min(file_id) FROM saved_files WHERE kind = 'capacity_csv' GROUP BY body)
      AND line_no > 1 AND regexp_full_match(line, '[0-9]{4}-[0-9]{2}-[0-9]{2},(national|home|co),[0-9]{1,9}')
)
SELECT report_date,
       coalesce(sum(cores) FILTER (source = 'national'), 0)::BIGINT AS national_contribution,
       coalesce(sum(cores) FILTER (source = 'home'), 0)::BIGINT AS home_contribution,
       coalesce(sum(cores) FILTER (source = 'co'), 0)::BIGINT AS co_contribution
FROM {{report_days}} LEFT JOIN returns USING (report_date)
GROUP BY ALL
