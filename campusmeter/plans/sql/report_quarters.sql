-- The reported quarters, each with its first midnight (s) and the next quarter's (t).
SELECT year(s) || 'Q' || quarter(s) AS quarter_label, (s + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end,
       s, s + INTERVAL 3 MONTH AS t
FROM range(TIMESTAMP '2012-01-01', TIMESTAMP '2018-07-01', INTERVAL 3 MONTH) quarters(s)
