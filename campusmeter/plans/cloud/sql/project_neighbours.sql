-- The pairs of projects that share a user, each project being its own neighbour too.
WITH links AS (SELECT DISTINCT project_id, created_by FROM instances WHERE project_id IS NOT NULL)
SELECT DISTINCT one.project_id, another.project_id AS neighbour FROM links one JOIN links another USING (created_by)
