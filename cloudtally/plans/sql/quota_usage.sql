-- Live compute usage per project against compute quotas.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY extracted_at DESC) AS rn
                 FROM vm_instances) WHERE rn = 1
), live AS (SELECT * FROM cur WHERE deleted = 0 AND deleted_at IS NULL),
used AS (
  SELECT p.id AS project_id, count(live.uuid) AS ui, coalesce(sum(coalesce(live.vcpus, 0)), 0) AS uv,
         coalesce(sum(coalesce(live.memory_mb, 0)), 0) AS um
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
SELECT used.project_id, CAST(ui AS BIGINT) AS used_instances, CAST(uv AS BIGINT) AS used_vcpus,
       CAST(um AS BIGINT) AS used_memory, CAST(qi AS BIGINT) AS quota_instances,
       CAST(qv AS BIGINT) AS quota_vcpus, CAST(qm AS BIGINT) AS quota_memory,
       coalesce((qi >= 0 AND ui > qi), false) OR coalesce((qv >= 0 AND uv > qv), false)
         OR coalesce((qm >= 0 AND um > qm), false) AS over_quota
FROM used LEFT JOIN qa ON qa.project_id = used.project_id
