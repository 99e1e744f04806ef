-- What the directory says about each address. Join with IS NOT DISTINCT FROM: the null address has a row.
WITH listed AS (
    SELECT address, list(faculty ORDER BY place) AS faculties
    FROM (SELECT address, faculty, min(place) AS place FROM {{directory_bands}} GROUP BY ALL)
    GROUP BY address
), named AS (
    SELECT lower(mail) AS address, arg_min(list_filter(display_names, lambda n: n IS NOT NULL)[1], entry_id) AS name
    FROM directory_entries
    GROUP BY ALL
), resolved AS (
    SELECT a.address,
           CASE WHEN a.address IS NULL OR regexp_full_match(a.address, '\s*') THEN ['Unknown']
                WHEN NOT contains(a.address, 'unihome') THEN ['External']
                ELSE coalesce(listed.faculties, ['Unknown']) END AS faculties,
           CASE WHEN contains(a.address, 'unihome') THEN named.name END AS display_name
    FROM {{known_addresses}} a
    LEFT JOIN listed ON listed.address = lower(a.address)
    LEFT JOIN named ON named.address = lower(a.address)
)
SELECT *, faculties[1] AS faculty FROM resolved
