-- Live volumes and their size per project beside the storage quotas.
WITH live AS (SELECT * FROM volumes WHERE deleted = 0 AND deleted_at IS NULL),
used AS (
  SELECT p.id AS project_id, count(live.id) AS n, coalesce(sum(coalesce(live.size, 0)), 0) AS s
  FROM projects p LEFT JOIN live ON live.project_id = p.id GROUP BY p.id
), qa AS (
  SELECT project_id,
    max(hard_limit) FILTER (WHERE service = 'compute' AND lower(resource) = 'instances') AS qi,
    max(hard_limit) FILTER (WHERE service = 'compute' AND lower(resource) = 'cores') AS qv,
    max(hard_limit) FILTER (WHERE service = 'compute' AND lower(resource) = 'ram') AS qm,
    sum(CASE WHEN hard_limit >= 0 THEN hard_limit ELSE 0 END)
      FILTER (WHERE service = 'storage' AND starts_with(lower(resource), 'gigabytes')) AS qg,
    sum(CASE WHEN hard_limit >= 0 THEN hard_limit ELSE 0 END)
      FILTER (WHERE service = 'storage' AND starts_with(lower(resource), 'snapshots')) AS qs,
    sum(CASE WHEN hard_limit >= 0 THEN hard_limit ELSE 0 END)
      FILTER (WHERE service = 'storage' AND starts_with(lower(resource), 'volumes')) AS qc
  FROM quota_limits WHERE deleted = 0 GROUP BY project_id
)
SELECT used.project_id, CAST(n AS BIGINT) AS volumes, CAST(s AS BIGINT) AS volume_size,
       CAST(qg AS BIGINT) AS quota_volume_total, CAST(qc AS BIGINT) AS quota_volume_count
FROM used LEFT JOIN qa ON qa.project_id = used.project_id
