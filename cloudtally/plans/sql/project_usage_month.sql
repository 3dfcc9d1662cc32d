-- June 2026 instance-days per project by a range join of the month's days
-- (run clock 2026-07-01 00:00:00).
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY extracted_at DESC) AS rn
                 FROM vm_instances) WHERE rn = 1
), life AS (
  SELECT uuid, project_id, CAST(created_at AS DATE) AS s,
         CASE WHEN deleted_at IS NULL OR deleted_at > TIMESTAMP '2026-07-01 00:00:00'
              THEN DATE '2026-07-01' ELSE CAST(deleted_at AS DATE) END AS e,
         coalesce(vcpus, 0) AS v, coalesce(memory_mb, 0) AS m,
         coalesce(root_gb, 0) + coalesce(ephemeral_gb, 0) AS d
  FROM cur WHERE created_at IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2026-06-01 00:00:00', TIMESTAMP '2026-06-30 00:00:00',
                                     INTERVAL 1 DAY)) AS DATE) AS day
), per AS (
  SELECT project_id,
         CAST(count(DISTINCT uuid) AS BIGINT) AS instances,
         CAST(count(*) AS BIGINT) AS instance_days,
         CAST(sum(v) AS BIGINT) AS vcpu_days,
         CAST(sum(m) AS BIGINT) AS memory_mb_days,
         CAST(sum(d) AS BIGINT) AS storage_gb_days
  FROM days JOIN life ON life.s <= days.day AND days.day < life.e
  GROUP BY project_id
)
SELECT per.project_id, projects.name AS project_name, instances, instance_days, vcpu_days,
       memory_mb_days, storage_gb_days
FROM per LEFT JOIN projects ON projects.id = per.project_id
