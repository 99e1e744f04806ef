-- The usage lines that name a login and a whole number of minutes.
FROM {{usage_lines}} WHERE login <> '' AND "minutes" IS NOT NULL
