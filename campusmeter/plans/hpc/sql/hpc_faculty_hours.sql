-- Each faculty's usage per quarter, with its share of the minutes.
WITH used AS MATERIALIZED {{hpc_attribute_usage}}, by_faculty AS (
    SELECT quarter_label, faculty, coalesce(sum("minutes"), 0)::BIGINT AS total, count(login) AS usage_rows
    FROM (SELECT DISTINCT quarter_label, unnest(list_value{{faculty_names}}) AS faculty FROM used)
    LEFT JOIN used USING (quarter_label, faculty)
    GROUP BY ALL
), divided AS (
    SELECT *, nullif(sum(total) OVER (PARTITION BY quarter_label), 0) AS whole,
           total * 10000 // whole AS hundredths, total * 10000 % whole AS left_over
    FROM by_faculty
)
SELECT quarter_label, faculty, total AS "minutes", usage_rows, total // 60 AS "hours", {{even_percent}} AS "percent"
FROM divided
