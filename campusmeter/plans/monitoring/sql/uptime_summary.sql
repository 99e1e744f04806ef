-- Each cell's uptime, with the lowest whole percent of its service and of its report.
WITH cells AS (
    SELECT file_id, entry_pos AS service_pos, (generate_subscripts(listed, 1) - 1)::INTEGER AS cell_pos,
           unnest(listed) AS one
    FROM (SELECT *, json_extract(entry, '$.cells[*]') AS listed FROM {{json_entries}})
), figures AS (
    SELECT e.file_id, entry_pos AS service_pos, coalesce(cell_pos, -1) AS cell_pos, entry ->> 'service' AS service,
           one ->> 'name' AS cell, (one ->> 'uptime')::DOUBLE AS uptime,
           (entry ->> 'target')::DOUBLE AS target, (entry ->> 'national')::DOUBLE AS "national"
    FROM {{json_entries}} e LEFT JOIN cells ON cells.file_id = e.file_id AND cells.service_pos = entry_pos
    WHERE kind = 'uptime_json'
)
SELECT *, floor(min(least(uptime, target, "national")) OVER (PARTITION BY file_id, service_pos))::INTEGER
           AS service_floor,
       floor(min(least(uptime, target, "national", 100)) OVER (PARTITION BY file_id))::INTEGER AS report_floor
FROM figures
