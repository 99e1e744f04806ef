-- The distinct outages that have a service, a start and an end.
SELECT DISTINCT service, (outage ->> 'start')::BIGINT AS start_ms, (outage ->> 'end')::BIGINT AS end_ms,
       (outage ->> 'planned')::BOOLEAN AS planned
FROM (
    SELECT entry ->> 'service' AS service, unnest(json_extract(entry, '$.outages[*]')) AS outage
    FROM {{json_entries}} WHERE kind = 'outage_json'
)
WHERE service IS NOT NULL AND start_ms IS NOT NULL AND end_ms IS NOT NULL
