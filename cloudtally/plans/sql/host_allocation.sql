-- Live allocation against the capacity of each host in the newest listing.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY extracted_at DESC) AS rn
                 FROM vm_instances) WHERE rn = 1
), live AS (SELECT * FROM cur WHERE deleted = 0 AND deleted_at IS NULL),
latest AS (
  SELECT * FROM compute_listings
  WHERE snapshot_at = (SELECT max(snapshot_at) FROM compute_listings) LIMIT 1
), hyps AS (
  SELECT split_part(h.hypervisor_hostname, '.', 1) AS host, max(h.vcpus) AS cpus,
         max(h.memory_mb) AS memory_mb
  FROM (SELECT unnest(hypervisors) AS h FROM latest) GROUP BY 1
), used AS (
  SELECT hyps.host, count(live.uuid) AS instances, coalesce(sum(coalesce(live.vcpus, 0)), 0) AS vcpus,
         coalesce(sum(coalesce(live.memory_mb, 0)), 0) AS memory
  FROM hyps LEFT JOIN live ON split_part(live.host, '.', 1) = hyps.host
  GROUP BY hyps.host
)
SELECT hyps.host, hyps.cpus, hyps.memory_mb, CAST(used.instances AS BIGINT) AS instances,
       CAST(used.vcpus AS BIGINT) AS vcpus, CAST(used.memory AS BIGINT) AS memory,
       CASE WHEN hyps.cpus <> 0 THEN CAST(used.vcpus AS DOUBLE) / hyps.cpus END AS cpu_ratio,
       CASE WHEN hyps.memory_mb <> 0 THEN CAST(used.memory AS DOUBLE) / hyps.memory_mb END AS memory_ratio
FROM hyps JOIN used ON used.host IS NOT DISTINCT FROM hyps.host
