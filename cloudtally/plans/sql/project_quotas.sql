-- Six quota limits per project, pivoted with filtered aggregates.
WITH qa AS (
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
SELECT p.id AS project_id, CAST(qi AS BIGINT) AS quota_instances, CAST(qv AS BIGINT) AS quota_vcpus,
       CAST(qm AS BIGINT) AS quota_memory, CAST(qg AS BIGINT) AS quota_volume_total,
       CAST(qs AS BIGINT) AS quota_snapshot, CAST(qc AS BIGINT) AS quota_volume_count
FROM projects p LEFT JOIN qa ON qa.project_id = p.id
