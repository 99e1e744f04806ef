-- The reported days, each with the midnight that opens it (d) and the one that ends it (e).
SELECT d::DATE AS report_date, d, d + INTERVAL 1 DAY AS e
FROM range(TIMESTAMP '2016-07-01', TIMESTAMP '2018-07-01', INTERVAL 1 DAY) days(d)
