-- The past year's outages.
SELECT *, epoch_ms(start_ms)::DATE AS outage_date, abs(start_ms - end_ms) / 3600000 AS "hours"
FROM {{reported_outages}}
WHERE epoch_ms(start_ms) BETWEEN TIMESTAMP '2017-07-01 06:00:00' AND TIMESTAMP '2018-07-01 06:00:00'
