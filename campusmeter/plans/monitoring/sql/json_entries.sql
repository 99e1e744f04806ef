-- The items of every saved file that is a complete JSON array, numbered from 0.
SELECT file_id, kind, saved_at, (generate_subscripts(items, 1) - 1)::INTEGER AS entry_pos, unnest(items) AS entry
FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS items FROM saved_files)
