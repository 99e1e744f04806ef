-- Each machine on each day that it comes near, with the facts that the daily rules are made of.
SELECT *,
       created BETWEEN d AND e AS started,
       coalesce(deleted BETWEEN d AND e, false) AS ended,
       coalesce(created < d AND (active OR deleted > e), false) AS whole_day,
       started OR ended OR whole_day AS touches,
       touches AND NOT (started AND (ended OR deleted IS NULL)) AS lasting,
       coalesce((created < e AND (active OR deleted > e))
                OR (created < d AND d < deleted AND deleted < e), false) AS held
FROM instances
JOIN {{report_days}} days
  ON least(created, deleted) <= e
 AND d <= CASE WHEN active OR deleted IS NULL THEN TIMESTAMP '9999-01-01' ELSE greatest(created, deleted) END
