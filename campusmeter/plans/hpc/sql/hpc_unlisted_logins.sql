-- Usage of the logins that their quarter's rosters lack.
SELECT login, count(DISTINCT quarter_label) AS "quarters", sum("minutes")::BIGINT AS "minutes",
       coalesce(sum("minutes") FILTER (decided_by = 'unlisted'), 0)::BIGINT AS external_minutes,
       (SELECT arg_max(a.email, id) FROM user_accounts a
        WHERE service = 'hpc' AND a.email <> '' AND username = login) AS email
FROM {{hpc_attribute_usage}}
ANTI JOIN (SELECT quarter_label, username AS login FROM {{hpc_read_roster}}) USING (quarter_label, login)
GROUP BY login
