-- Every line of every saved file, numbered from 1.
SELECT file_id, kind, quarter_label, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM saved_files)
