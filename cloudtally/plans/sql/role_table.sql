-- Valid role, user and project triples from direct user-on-project grants.
SELECT DISTINCT r.name AS role, g.actor_id AS "user", g.target_id AS project
FROM grants g JOIN role_names r ON r.id = g.role_id
WHERE lower(g.type) = 'userproject'
  AND g.actor_id IN (SELECT id FROM accounts)
  AND g.target_id IN (SELECT id FROM projects)
