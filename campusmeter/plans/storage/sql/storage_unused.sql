-- Daily unused storage per product family.
PIVOT {{daily_gauges}} ON scope IN ('computational', 'market', 'vault')
USING coalesce(sum(unused), 0)::DECIMAL(25, 2) GROUP BY report_date
