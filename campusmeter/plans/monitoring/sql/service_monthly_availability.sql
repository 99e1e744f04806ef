-- Cuts each service's time at every outage's and month's edge, and adds up the stretches that an outage covers.
WITH outages AS MATERIALIZED (
    SELECT service, planned, least(start_ms, end_ms) AS low, greatest(start_ms, end_ms) AS high
    FROM {{reported_outages}}
), edges AS (
    SELECT service, unnest([low, high]) AS edge FROM outages
    UNION
    SELECT entry ->> 'service',
           epoch_ms(unnest(generate_series(TIMESTAMP '2017-07-01', TIMESTAMP '2018-07-01', INTERVAL 1 MONTH)))
    FROM {{json_entries}} WHERE kind = 'outage_json'
), stretches AS (
    SELECT service, date_trunc('month', epoch_ms(edge))::DATE AS "month",
           lead(edge) OVER (PARTITION BY service ORDER BY edge) - edge AS length,
           (SELECT bool_or(planned IS NOT true) FROM outages o
            WHERE o.service = edges.service AND low <= edge AND edge < high) AS unplanned
    FROM edges
)
SELECT service, "month", coalesce(sum(length) FILTER (unplanned IS NOT NULL), 0)::BIGINT AS down_ms,
       coalesce(sum(length) FILTER (unplanned), 0)::BIGINT AS unplanned_ms,
       100 * (sum(length) - down_ms) / sum(length) AS availability
FROM stretches
WHERE service IS NOT NULL AND "month" BETWEEN DATE '2017-07-01' AND DATE '2018-06-01'
GROUP BY service, "month"
