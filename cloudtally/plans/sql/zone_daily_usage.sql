-- Daily allocated capacity per zone of the newest host topology, by range join
-- (run clock 2026-07-01 00:00:00).
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY extracted_at DESC) AS rn
                 FROM vm_instances) WHERE rn = 1
), latest AS (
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
), life AS (
  SELECT hz.zone, CAST(created_at AS DATE) AS s,
         CASE WHEN deleted_at IS NULL OR deleted_at > TIMESTAMP '2026-07-01 00:00:00'
              THEN DATE '2026-07-01' ELSE CAST(deleted_at AS DATE) END AS e,
         coalesce(vcpus, 0) AS v, coalesce(memory_mb, 0) AS m,
         coalesce(root_gb, 0) + coalesce(ephemeral_gb, 0) AS d
  FROM cur LEFT JOIN hz ON cur.host = hz.host
  WHERE created_at IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), TIMESTAMP '2026-06-30 00:00:00',
                                     INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT min(s) AS first_day FROM life) WHERE first_day IS NOT NULL
)
SELECT days.day, life.zone AS availability_zone,
       CAST(count(*) AS BIGINT) AS instances,
       CAST(sum(v) AS BIGINT) AS vcpus,
       CAST(sum(m) AS BIGINT) AS memory,
       CAST(sum(d) AS BIGINT) AS local_storage
FROM days JOIN life ON life.s <= days.day AND days.day < life.e
GROUP BY days.day, life.zone
