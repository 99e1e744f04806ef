-- The slices of the table of vCPUs in use.
SELECT slice_name, used.*
FROM {{cloud_used}} used
JOIN (VALUES
    ('oneMonth', DATE '2018-04-30', DATE '2018-05-31'), ('threeMonths', DATE '2018-02-28', DATE '2018-05-31'),
    ('sixMonths', DATE '2017-11-30', DATE '2018-05-31'), ('year', DATE '2017-05-31', DATE '2018-05-31'),
    ('all', DATE '2012-01-01', DATE '2018-05-31'), ('on', DATE '2017-03-15', DATE '2017-03-15')
) slices(slice_name, first_day, last_day) ON report_date BETWEEN first_day AND last_day
