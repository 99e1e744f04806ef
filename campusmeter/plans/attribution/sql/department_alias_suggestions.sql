-- Unmatched department names and the nearest alias. DuckDB measures edits in bytes, so the letters
-- of each pair of texts are first recoded as one ASCII character each.
WITH missed AS (
    SELECT text, count(*) AS occurrences
    FROM (SELECT department FROM user_accounts WHERE service = 'hpc'
          UNION ALL SELECT department FROM {{hpc_read_roster}}) t
    JOIN {{department_faculties}} d ON d.department IS NOT DISTINCT FROM t.department
    WHERE matched_by = 'none' AND text <> ''
    GROUP BY text
), pairs AS (
    SELECT text, code, label, lookup_id, array_to_string(list_distinct(string_split(text || code, '')), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda n: chr(n::INTEGER)), '') AS plain
    FROM missed JOIN site_lookups ON kind = 'department_alias'
), nearest AS (
    SELECT text, code, label, levenshtein(translate(text, letters, plain), translate(code, letters, plain)) AS distance
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY distance, lookup_id) = 1
)
SELECT missed.text AS department, occurrences, code AS nearest_alias, label AS faculty, distance::INTEGER AS distance
FROM missed LEFT JOIN nearest ON nearest.text = missed.text AND distance <= 3
