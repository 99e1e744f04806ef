-- The gaps of more than a day between a cell's launches.
SELECT cell, last_launch, next_launch, date_sub('second', last_launch, next_launch) AS silent_seconds
FROM (
    SELECT cell, lag(created) OVER (PARTITION BY cell ORDER BY created) AS last_launch, created AS next_launch
    FROM (SELECT coalesce(nullif(cell_name, ''), 'NULL') AS cell, created FROM instances)
)
WHERE next_launch > last_launch + INTERVAL 24 HOUR
