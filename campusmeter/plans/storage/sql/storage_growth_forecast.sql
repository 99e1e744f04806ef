-- The least-squares line through each gauge's last year.
SELECT collection_id, product_code, count(*) AS points,
       CASE WHEN min(y) = max(y) THEN 0 ELSE regr_slope(y, x) END AS growth_per_day,
       greatest(regr_intercept(y, x) + 90 * regr_slope(y, x), 0) AS forecast_gb,
       last(provisioned ORDER BY x)::DECIMAL(25, 2) AS provisioned
FROM (
    SELECT collection_id, product_code, (epoch(extraction_date) - epoch(TIMESTAMP '2018-07-01')) / 86400 AS x,
           sum(used_capacity) AS y, sum(allocated_capacity) AS provisioned
    FROM {{gauge_readings}}
    WHERE product IS NOT NULL AND used_capacity IS NOT NULL
      AND extraction_date >= TIMESTAMP '2017-07-01' AND extraction_date < TIMESTAMP '2018-07-01'
    GROUP BY ALL
)
GROUP BY collection_id, product_code
HAVING count(*) >= 3
