-- The readings in force when each month ended, summed per gauge.
SELECT closes::DATE - 1 AS month_end, collection_id, product_code, extraction_date AS last_read,
       sum(allocated_capacity)::DECIMAL(25, 2) AS provisioned, sum(used_capacity)::DECIMAL(25, 2) AS used,
       sum(headroom)::DECIMAL(25, 2) AS unused
FROM {{gauge_readings}}
JOIN generate_series(TIMESTAMP '2012-02-01', TIMESTAMP '2018-07-01', INTERVAL 1 MONTH) months(closes)
    ON extraction_date < closes AND closes <= superseded
GROUP BY ALL
