-- One contact per project: managers before members, then greatest user id and identity id.
WITH roles AS (
  SELECT id, CASE WHEN lower(name) = 'tenantmanager' THEN 1 ELSE 0 END AS pr
  FROM role_names WHERE lower(name) IN ('tenantmanager', 'member')
), holders AS (
  SELECT g.target_id, g.actor_id, r.pr, i.id AS identity_id
  FROM grants g JOIN roles r ON r.id = g.role_id JOIN identities i ON i.user_id = g.actor_id
  WHERE lower(g.type) = 'userproject'
)
SELECT target_id AS project_id, CASE WHEN pr = 1 THEN 'TenantManager' ELSE 'Member' END AS role,
       actor_id AS user_id, identity_id
FROM (SELECT *, row_number() OVER (PARTITION BY target_id
                                   ORDER BY pr DESC, actor_id DESC, identity_id DESC) AS rn
      FROM holders)
WHERE rn = 1
