-- The days and faculties that held a machine, once every record has arrived.
SELECT * FROM {{faculty_load}} WHERE instances > 0
