-- One row per metric sample.
SELECT file_id, entry_pos AS series_pos, point_pos, target, try_cast(point ->> 1 AS BIGINT) AS epoch_s,
       CASE WHEN isfinite(try_cast(point ->> 0 AS DOUBLE)) THEN try_cast(point ->> 0 AS DOUBLE) END AS "value"
FROM (
    SELECT file_id, entry_pos, target, (generate_subscripts(points, 1) - 1)::INTEGER AS point_pos,
           unnest(points) AS point
    FROM (
        SELECT *, entry ->> 'target' AS target, json_extract(entry, '$.datapoints[*]') AS points
        FROM {{json_entries}} WHERE kind = 'metric_json'
    )
)
QUALIFY bool_and(json_array_length(point) = 2) OVER (PARTITION BY file_id)
