-- A year of chart points: an anchor, then the samples that have a value.
WITH samples AS (
    SELECT * FROM {{read_metric_json}} JOIN {{chart_targets}} USING (target)
    WHERE epoch_s BETWEEN epoch(TIMESTAMP '2017-07-01 06:00:00') AND epoch(TIMESTAMP '2018-07-01 06:00:00')
)
SELECT file_id, series_pos, 0 AS "position", series_key,
       arg_min(epoch_s, point_pos) - 1000 AS epoch_s, 0::DOUBLE AS "value"
FROM samples GROUP BY file_id, series_pos, series_key
UNION ALL
SELECT file_id, series_pos, (row_number() OVER (PARTITION BY file_id, series_pos ORDER BY point_pos))::INTEGER,
       series_key, epoch_s, "value"
FROM samples WHERE "value" IS NOT NULL
