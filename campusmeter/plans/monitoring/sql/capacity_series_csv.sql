-- The last 31 days of the charted metrics.
SELECT file_id, line_no, series_key, sampled_at, "value"
FROM {{read_metric_csv}} JOIN {{chart_targets}} USING (target)
WHERE sampled_at BETWEEN TIMESTAMP '2018-05-31 06:00:00' AND TIMESTAMP '2018-07-01 06:00:00'
