-- Each account's total lines against its users' lines, per usage export.
SELECT file_id, account, quarter_label, (sum("minutes") FILTER (login = ''))::BIGINT AS reported_minutes,
       coalesce(sum("minutes") FILTER (login <> ''), 0)::BIGINT AS user_minutes,
       reported_minutes - user_minutes AS difference, count(*) FILTER ("minutes" IS NULL) AS unreadable_lines
FROM {{usage_lines}}
GROUP BY file_id, account, quarter_label
