-- Every pair of a reported day and a faculty.
SELECT *, unnest(list_value{{faculty_names}}) AS faculty FROM {{report_days}}
