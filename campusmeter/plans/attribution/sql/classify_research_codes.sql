-- Every request's dominant research code and its faculty.
SELECT request_id, for_code,
       coalesce((SELECT arg_min(label, lookup_id) FROM site_lookups
                 WHERE kind = 'research_prefix' AND starts_with(for_code, code)), 'Unknown') AS faculty
FROM (
    SELECT id AS request_id,
           CASE WHEN for_percentage_1 + for_percentage_2 + for_percentage_3 IS NULL THEN field_of_research_1
                ELSE CASE greatest(for_percentage_1, for_percentage_2, for_percentage_3)
                    WHEN for_percentage_2 THEN field_of_research_2
                    WHEN for_percentage_3 THEN field_of_research_3
                    ELSE field_of_research_1 END
           END AS for_code
    FROM allocation_requests
)
