-- Daily granted storage per product family.
PIVOT {{daily_grants}} ON scope IN ('computational', 'market', 'vault')
USING coalesce(sum(granted), 0)::DECIMAL(25, 2) GROUP BY report_date
