-- Each usable department number in the directory, with its place in the directory's order and its band.
SELECT lower(mail) AS address, [entry_id, position] AS place, max(code) AS band, arg_max(label, code) AS faculty
FROM (
    SELECT entry_id, mail, generate_subscripts(department_numbers, 1) AS position, unnest(department_numbers) AS number
    FROM directory_entries
) numbers
JOIN site_lookups ON kind = 'department_band' AND code <= left(number, 3)
WHERE regexp_matches(number, '^[0-9]{3}')
GROUP BY ALL
