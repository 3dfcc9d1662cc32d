-- Projects whose allocation ended before the run (2026-07-01) but that still hold live instances or volumes.
WITH machines AS (
    SELECT project_id, count(*) AS n, sum(coalesce(vcpus, 0)) AS v, sum(coalesce(memory_mb, 0)) AS m
    FROM {current_instances} WHERE deleted = 0 AND deleted_at IS NULL GROUP BY project_id
), disks AS (
    SELECT project_id, count(*) AS n, sum(coalesce(size, 0)) AS s
    FROM volumes WHERE deleted = 0 AND deleted_at IS NULL GROUP BY project_id
)
SELECT a.project_id, a.id AS allocation_id, a.end_date, a.contact_email, a.chief_investigator,
       coalesce(i.n, 0) AS instances, CAST(coalesce(i.v, 0) AS BIGINT) AS vcpus,
       CAST(coalesce(i.m, 0) AS BIGINT) AS memory, coalesce(d.n, 0) AS volumes,
       CAST(coalesce(d.s, 0) AS BIGINT) AS volume_size
FROM {allocation_table} AS a
LEFT JOIN machines AS i ON i.project_id = a.project_id
LEFT JOIN disks AS d ON d.project_id = a.project_id
WHERE a.project_id IS NOT NULL AND a.end_date < TIMESTAMP '2026-07-01'
  AND (i.n IS NOT NULL OR d.n IS NOT NULL)
