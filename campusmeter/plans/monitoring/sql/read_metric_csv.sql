-- The well-formed lines of the CSV metric responses that have a value.
SELECT file_id, line_no, split_part(line, ',', 1) AS target,
       try_cast(split_part(line, ',', 2) AS TIMESTAMP) AS sampled_at,
       try_cast(split_part(line, ',', 3) AS DOUBLE) AS "value"
FROM {{file_lines}}
WHERE kind = 'metric_csv' AND regexp_full_match(line, '[^,]*,\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,[-+0-9.eE]+')
  AND sampled_at IS NOT NULL AND "value" IS NOT NULL
