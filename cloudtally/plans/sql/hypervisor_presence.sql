-- Hypervisor presence by poll sequence number; zone from the same poll's host map,
-- else the cell of the routed id; capacity from the latest sighting.
WITH polls AS (
  SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS seq
  FROM (SELECT DISTINCT snapshot_at FROM compute_listings WHERE aggregates IS NOT NULL)
), recs AS (
  SELECT DISTINCT c.snapshot_at, c.aggregates, c.hypervisors FROM compute_listings c
  WHERE aggregates IS NOT NULL
), aggs AS (
  SELECT snapshot_at, unnest(aggregates) AS a, generate_subscripts(aggregates, 1) AS pos FROM recs
), zoned AS (
  SELECT snapshot_at, pos, a.hosts AS hosts,
         CASE WHEN regexp_matches(a.id, '^[^!]*!([^@]*)@(.*)$')
              THEN regexp_extract(a.id, '^[^!]*!([^@]*)@(.*)$', 1) ELSE a.availability_zone END AS zone
  FROM aggs
), hosts AS (
  SELECT snapshot_at, pos, zone, split_part(unnest(hosts), '.', 1) AS host FROM zoned
  WHERE zone IS NOT NULL AND zone <> ''
), hz AS (
  SELECT snapshot_at, host, zone
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_at, host ORDER BY pos DESC) AS rn FROM hosts)
  WHERE rn = 1
), hyps AS (
  SELECT snapshot_at, unnest(hypervisors) AS h, generate_subscripts(hypervisors, 1) AS pos FROM recs
), sightings AS (
  SELECT y.snapshot_at, y.pos, p.seq,
         CASE WHEN regexp_matches(h.id, '^[^!]*!([^@]*)@(.*)$')
              THEN TRY_CAST(regexp_extract(h.id, '^[^!]*!([^@]*)@(.*)$', 2) AS INTEGER)
              ELSE TRY_CAST(h.id AS INTEGER) END AS id,
         coalesce(hz.zone, CASE WHEN regexp_matches(h.id, '^[^!]*!([^@]*)@(.*)$')
                                THEN regexp_extract(h.id, '^[^!]*!([^@]*)@(.*)$', 1) END) AS zone,
         split_part(h.hypervisor_hostname, '.', 1) AS host,
         h.hypervisor_hostname AS hostname, h.host_ip AS ip_address, h.vcpus AS cpus,
         h.memory_mb AS memory, h.local_gb AS local_storage
  FROM hyps y
  JOIN polls p ON p.snapshot_at = y.snapshot_at
  LEFT JOIN hz ON hz.snapshot_at = y.snapshot_at AND hz.host = split_part(h.hypervisor_hostname, '.', 1)
), latest AS (
  SELECT *, max(seq) OVER (PARTITION BY id, zone, host) AS s,
         row_number() OVER (PARTITION BY id, zone, host ORDER BY seq DESC, pos DESC) AS rn
  FROM sightings
)
SELECT l.id, l.zone AS availability_zone, l.host, l.hostname, l.ip_address, l.cpus, l.memory,
       l.local_storage,
       CASE WHEN l.s = (SELECT max(seq) FROM polls) THEN p1.snapshot_at ELSE p2.snapshot_at END AS last_seen,
       l.s = (SELECT max(seq) FROM polls) AS active
FROM latest l
JOIN polls p1 ON p1.seq = l.s
LEFT JOIN polls p2 ON p2.seq = l.s + 1
WHERE l.rn = 1
