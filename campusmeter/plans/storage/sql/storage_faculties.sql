-- The faculties as storage requests number them.
SELECT generate_subscripts(labels, 1) AS faculty_code, unnest(labels) AS coded_faculty
FROM (SELECT ['ABP', 'FBE', 'FoA', 'MGSE', 'MSE', 'MLS', 'MDHS', 'FoS', 'VAS', 'VCAMCM', 'Services'] AS labels)
