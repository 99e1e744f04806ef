-- Yesterday's machines, and the daily rules that count each.
SELECT id AS instance_id, project_id, cell_name, vcpus, created, deleted, active,
       touches AS touches_day, lasting AS touches_day_lasting, held AS held_on_day, whole_day AS ran_whole_day
FROM {{machine_days}}
WHERE report_date = DATE '2018-06-30' AND touches
