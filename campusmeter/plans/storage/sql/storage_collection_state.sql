-- The readings in each of three views.
SELECT view_name, collection_id, product_code, extraction_date, allocated_capacity, used_capacity, headroom, faculty
FROM (SELECT *, unnest(['history', 'on_day', 'as_of']) AS view_name FROM {{gauge_readings}})
WHERE product IS NOT NULL AND CASE view_name
    WHEN 'on_day' THEN extraction_date::DATE = DATE '2016-02-06'
    WHEN 'as_of' THEN extraction_date < TIMESTAMP '2016-02-07' AND superseded >= TIMESTAMP '2016-02-07'
    ELSE true END
