-- The charted metrics and their titles.
SELECT * FROM (VALUES
    ('cell.home1.capacity_768', 'Home 1'), ('cell.home2.capacity_768', 'Home 2'),
    ('cell.home3.capacity_768', 'Home 3'), ('cell.private.capacity_768', 'Private')
) targets(target, series_key)
