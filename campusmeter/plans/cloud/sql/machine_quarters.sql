-- Each machine in each quarter, with whether it counts under each of the period rules.
SELECT *,
       (s <= deleted AND deleted < t) OR (s <= created AND created < t)
           OR (created < s AND (active OR deleted >= t)) AS active_in_period,
       (s <= deleted AND deleted < t) OR (s <= created AND created < t)
           OR (created < s AND (deleted IS NULL OR deleted >= t)) AS active_by_end_time,
       (s <= deleted AND deleted < t) OR created BETWEEN s AND t OR (active AND created <= t) AS changed_or_running,
       created < t AND (deleted IS NULL OR deleted > s) AS overlaps_period
FROM instances
JOIN {{report_quarters}} quarters ON least(created, deleted) <= t
