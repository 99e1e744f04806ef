-- Each silence of over thirty days, tested against every ledger entry of its gauge.
WITH gaps AS (
    SELECT collection_id, product_code, extraction_date AS last_read,
           least(superseded, TIMESTAMP '2018-07-01') AS gap_end, coalesce(sum(used_capacity), 0) AS carried
    FROM {{gauge_readings}}
    WHERE product IS NOT NULL AND gap_end > last_read + INTERVAL 30 DAY
    GROUP BY ALL
)
SELECT collection_id, product_code, last_read, nullif(gap_end, TIMESTAMP '2018-07-01') AS next_read,
       carried::DECIMAL(25, 2) AS carried_gb,
       coalesce(sum(size_gb) FILTER (booked <= last_read), 0)::DECIMAL(25, 2) AS granted_before,
       coalesce(sum(size_gb) FILTER (booked <= gap_end), 0)::DECIMAL(25, 2) AS granted_after,
       coalesce(sum(-size_gb) FILTER (size_gb < 0 AND booked > last_read AND booked <= gap_end), 0)::DECIMAL(25, 2)
           AS handed_back
FROM gaps LEFT JOIN (FROM {{ledger_entries}} WHERE booked < TIMESTAMP '2018-07-01') USING (collection_id, product_code)
GROUP BY ALL
