-- Use per product at the midnight that began yesterday.
SELECT product, DATE '2018-06-30' AS on_date, sum(used_capacity)::DECIMAL(25, 2) AS used
FROM {{gauge_readings}}
WHERE product IS NOT NULL AND extraction_date <= TIMESTAMP '2018-06-30' AND superseded > TIMESTAMP '2018-06-30'
GROUP BY product
