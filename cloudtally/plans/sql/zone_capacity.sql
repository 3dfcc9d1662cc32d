-- Physical capacity per zone of the newest listing.
WITH latest AS (
  SELECT * FROM compute_listings
  WHERE snapshot_at = (SELECT max(snapshot_at) FROM compute_listings) LIMIT 1
), aggs AS (
  SELECT unnest(aggregates) AS a, generate_subscripts(aggregates, 1) AS pos FROM latest
), zoned AS (
  SELECT pos, a.hosts AS hosts,
         CASE WHEN regexp_matches(a.id, '^[^!]*!([^@]*)@(.*)$')
              THEN regexp_extract(a.id, '^[^!]*!([^@]*)@(.*)$', 1) ELSE a.availability_zone END AS zone
  FROM aggs
), hosts AS (
  SELECT pos, zone, split_part(unnest(hosts), '.', 1) AS host FROM zoned
  WHERE zone IS NOT NULL AND zone <> ''
), hz AS (
  SELECT host, zone FROM (SELECT *, row_number() OVER (PARTITION BY host ORDER BY pos DESC) AS rn
                          FROM hosts) WHERE rn = 1
), hyps AS (
  SELECT unnest(hypervisors) AS h FROM latest
), placed AS (
  SELECT split_part(h.hypervisor_hostname, '.', 1) AS host,
         coalesce(hz.zone, CASE WHEN regexp_matches(h.id, '^[^!]*!([^@]*)@(.*)$')
                                THEN regexp_extract(h.id, '^[^!]*!([^@]*)@(.*)$', 1) END) AS zone,
         coalesce(h.vcpus, 0) AS cpus, coalesce(h.memory_mb, 0) AS memory_mb,
         coalesce(h.local_gb, 0) AS local_gb
  FROM hyps LEFT JOIN hz ON hz.host = split_part(h.hypervisor_hostname, '.', 1)
)
SELECT zone AS availability_zone, CAST(count(DISTINCT host) AS BIGINT) AS hosts,
       CAST(sum(cpus) AS BIGINT) AS cpus, CAST(sum(memory_mb) AS BIGINT) AS memory_mb,
       CAST(sum(local_gb) AS BIGINT) AS local_gb
FROM placed GROUP BY zone
