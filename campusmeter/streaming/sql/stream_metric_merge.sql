-- The most recently saved value of each series at each time.
SELECT target, epoch_s, "value", file_id
FROM {{read_metric_json}} JOIN saved_files USING (file_id)
WHERE target IS NOT NULL AND epoch_s IS NOT NULL AND "value" IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY target, epoch_s ORDER BY saved_at DESC, file_id DESC, series_pos DESC, point_pos DESC
) = 1
