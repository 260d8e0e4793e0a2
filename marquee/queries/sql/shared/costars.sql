WITH members AS (SELECT DISTINCT release_id, actor_id FROM {{shared/leads}})
SELECT DISTINCT a.actor_id, b.actor_id AS costar_id
FROM members a JOIN members b USING (release_id) WHERE a.actor_id <> b.actor_id
