-- Each gauge's latest readings against its balance.
SELECT *, CASE WHEN last_read IS NULL THEN 'never_read' WHEN "granted" IS NULL THEN 'not_granted'
               WHEN used > "granted" THEN 'over_used' WHEN provisioned <> "granted" THEN 'mismatch'
               ELSE 'ok' END AS status
FROM (
    SELECT collection_id, product_code, coalesce(sum(size_gb), 0)::DECIMAL(25, 2) AS "granted"
    FROM {{ledger_entries}}
    WHERE collection_id IS NOT NULL AND booked < TIMESTAMP '2018-07-01'
    GROUP BY ALL
)
FULL JOIN (
    SELECT collection_id, product_code, coalesce(sum(allocated_capacity), 0)::DECIMAL(25, 2) AS provisioned,
           coalesce(sum(used_capacity), 0)::DECIMAL(25, 2) AS used, extraction_date AS last_read,
           (DATE '2018-07-01' - extraction_date::DATE)::INTEGER AS silent_days
    FROM {{gauge_readings}}
    WHERE product IS NOT NULL AND extraction_date < TIMESTAMP '2018-07-01' AND superseded >= TIMESTAMP '2018-07-01'
    GROUP BY ALL
) USING (collection_id, product_code)
