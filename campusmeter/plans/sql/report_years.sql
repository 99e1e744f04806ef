-- The reported years, each with its first midnight (s) and the next year's (t).
SELECT year(s)::INTEGER AS "year", s, s + INTERVAL 1 YEAR AS t
FROM range(TIMESTAMP '2012-01-01', TIMESTAMP '2019-01-01', INTERVAL 1 YEAR) years(s)
